"""Distributed text classifiers: features, candidate fitting, selection and metrics.

Features are hashed term frequencies weighted by IDF (no vocabulary to build
or broadcast, fixed width at any corpus size) and the classifier is logistic
regression, binary for toxicity and multinomial for tone.  Candidates differ
in regularisation; the one with the lowest validation log loss wins.  All of
it runs in the JVM: fitting is a sequence of distributed aggregations and
scoring a row-local transform.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.sources.tables import stored
from threadlens.streaming.sinks import path_exists, settle_folder

TEXT_COL = "_model_text"
NUM_FEATURES = 1 << 16
LOG_FLOOR = 1e-15
# Texts that one task takes in each of the optimiser's passes.
TEXTS_PER_TASK = 20_000


@dataclass(frozen=True)
class Candidate:
    name: str
    reg_param: float
    elastic_net: float = 0.0
    max_iter: int = 50
    tol: float = 1e-4


# Candidate settings: L2 strength of logistic regression.
TOXICITY_CANDIDATES = (
    Candidate("logreg_l2_0.01", 0.01),
    Candidate("logreg_l2_0.1", 0.1),
)

SENTIMENT_CANDIDATES = (
    Candidate("softmax_l2_0.01", 0.01),
    Candidate("softmax_l2_0.1", 0.1),
)

# A round of training: a few steps of the optimiser, each over all rows.
TOXICITY_ROUND = Candidate("logreg_l2_0.001_rounds", 0.001, max_iter=3)


def feature_pipeline() -> Pipeline:
    """Tokenise on single spaces, hash term counts, weight by IDF."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=TEXT_COL, outputCol="_model_words", pattern=" ", gaps=True,
                       toLowercase=False, minTokenLength=1),
        HashingTF(inputCol="_model_words", outputCol="_model_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_model_tf", outputCol="_model_features"),
    ])


def classifier(candidate: Candidate, label: str, family: str) -> LogisticRegression:
    return LogisticRegression(featuresCol="_model_features", labelCol=label, family=family,
                              regParam=candidate.reg_param, elasticNetParam=candidate.elastic_net,
                              maxIter=candidate.max_iter, tol=candidate.tol, probabilityCol="_model_probability",
                              rawPredictionCol="_model_raw", predictionCol="_model_prediction")


def training_vectors(data: DataFrame, features: list, label: str) -> DataFrame:
    """The feature vectors of ``data`` and their labels, in as many partitions as their number asks for.

    The optimiser passes over them dozens of times, and every task of a pass
    reports to the driver.  A pass over a few thousand vectors takes
    milliseconds, so the partitions of the query before would be far too many.
    """
    tasks = max(1, math.ceil(features[-1].numDocs / TEXTS_PER_TASK))
    return PipelineModel(features).transform(data).select("_model_features", label).repartition(tasks)


def fit_candidates(train: DataFrame, text: str, label: str, candidates, family: str,
                   parallelism: int = 4) -> dict:
    """Fit every candidate on ``train``; returns ``{name: PipelineModel}``.

    The feature stages are fitted once and the feature vectors cached, so each
    candidate's optimiser iterates over ready vectors only.  Candidates are
    fitted from up to ``parallelism`` driver threads at once, as Spark's own
    tuning does, so their many small optimiser jobs share the cluster.
    """
    data = train.select(F.col(text).alias(TEXT_COL), F.col(label).cast("double").alias(label))
    features = feature_pipeline().fit(data)
    vectors = training_vectors(data, features.stages, label).cache()

    def fit(candidate: Candidate):
        return candidate.name, PipelineModel(features.stages + [classifier(candidate, label, family).fit(vectors)])

    try:
        vectors.count()
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
            return dict(pool.map(fit, candidates))
    finally:
        vectors.unpersist()


def train_in_rounds(train: DataFrame, text: str, label: str, folder: str, *, rounds: int = 5,
                    candidate: Candidate = TOXICITY_ROUND, family: str = "binomial") -> list[PipelineModel]:
    """Train in rounds, each from the coefficients that the one before left; returns the model after every round.

    Each model is saved under ``folder`` before the next round starts and is
    then read back, so a run that was stopped goes on after its last saved
    round and ends with the same models.  Use a new folder for new data.
    """
    spark = train.sparkSession
    paths = [f"{folder}/round={number}" for number in range(1, rounds + 1)]
    models = [load_model(path) for path in takewhile(lambda path: path_exists(spark, path), paths)]
    if len(models) == rounds:
        return models
    data = train.select(F.col(text).alias(TEXT_COL), F.col(label).cast("double").alias(label))
    features = models[-1].stages[:-1] if models else feature_pipeline().fit(data).stages
    vectors = training_vectors(data, features, label).cache()
    try:
        for path in paths[len(models):]:
            step = classifier(candidate, label, family)
            if models:
                # Spark's optimiser can start from a model, but Python has no setter for it.
                step._java_obj.setInitialModel(models[-1].stages[-1]._java_obj)
            staging = f"{folder}/_staging-{uuid.uuid4().hex}"
            PipelineModel([*features, step.fit(vectors)]).save(staging)
            settle_folder(spark, staging, path)
            models.append(load_model(path))
    finally:
        vectors.unpersist()
    return models


def round_metrics(models: list[PipelineModel], validation: DataFrame, text: str, label: str) -> DataFrame:
    """A row per round: its log loss and ``binary_metrics`` on ``validation``, and ``chosen`` for the lowest loss, the earliest on a tie."""
    scored = []
    for number, model in enumerate(models, 1):
        probabilities = class_probabilities(validation, model, text)
        loss = -F.log(F.greatest(F.get("_probs", F.col(label).cast("int")), F.lit(LOG_FLOOR)))
        scored.append(probabilities.select(F.lit(number).alias("round"), label, loss.alias("_loss"),
                                           (F.get("_probs", 1) > 0.5).cast("int").alias("prediction")))
    rows = stored(reduce(DataFrame.unionByName, scored), "round-predictions")
    losses = rows.groupBy("round").agg(F.avg("_loss").alias("log_loss"))
    best = F.row_number().over(_whole().orderBy("log_loss", "round"))
    return binary_metrics(rows, label, by=("round",)).join(losses, "round").withColumn("chosen", best == 1)


def class_probabilities(df: DataFrame, model: PipelineModel, text: str) -> DataFrame:
    """Add ``_probs`` (array of class probabilities) computed from column ``text``."""
    staged = df.withColumn(TEXT_COL, F.coalesce(F.col(text), F.lit("")))
    scored = model.transform(staged)
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("_model_probability").alias("_probs"))


def toxic_probability(df: DataFrame, model: PipelineModel, text: str, name: str = "prob_toxic") -> DataFrame:
    """Add the toxic-class probability of ``text`` (null for null text)."""
    scored = class_probabilities(df, model, text)
    return scored.withColumn(name, F.when(F.col(text).isNotNull(), F.get("_probs", 1))).drop("_probs")


def argmax_class(probs: Column) -> Column:
    """Index of the highest probability, the lowest index on ties."""
    best = F.array_max(probs)
    return (F.array_position(probs, best) - 1).cast("int")


def log_loss_and_accuracy(scored: DataFrame, label: str, predicted: Column) -> DataFrame:
    """One row: mean negative log probability of the true class, and accuracy."""
    p_true = F.greatest(F.get("_probs", F.col(label).cast("int")), F.lit(LOG_FLOOR))
    return scored.agg(F.avg(-F.log(p_true)).alias("log_loss"),
                      F.avg((predicted == F.col(label).cast("int")).cast("double")).alias("accuracy"))


def select_best(models: dict, validation: DataFrame, text: str, label: str, binary: bool = True) -> DataFrame:
    """``candidate, validation_log_loss, validation_accuracy, chosen`` for every candidate.

    The lowest log loss is chosen, ties to the first name in ascending order.
    """
    rows = None
    for name, model in sorted(models.items()):
        scored = class_probabilities(validation, model, text)
        if binary:
            predicted = (F.get("_probs", 1) > F.lit(0.5)).cast("int")
        else:
            predicted = argmax_class(F.col("_probs"))
        stats = log_loss_and_accuracy(scored, label, predicted).select(
            F.lit(name).alias("candidate"), F.col("log_loss").alias("validation_log_loss"),
            F.col("accuracy").alias("validation_accuracy"))
        rows = stats if rows is None else rows.unionByName(stats)
    best = F.row_number().over(_whole().orderBy("validation_log_loss", "candidate"))
    return rows.withColumn("chosen", best == 1)


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one for each value of ``by``: ``rows, accuracy, rmse, precision, recall, f1`` for class 1; 0 when undefined.

    One aggregation pass with partial sums, so it scales with the data.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    sums = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.sum(F.when(y == p, 1).otherwise(0)).alias("_correct"),
        F.sum((y - p) * (y - p)).alias("_sq"),
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).alias("_tp"),
        F.sum(F.when((y != 1) & (p == 1), 1).otherwise(0)).alias("_fp"),
        F.sum(F.when((y == 1) & (p != 1), 1).otherwise(0)).alias("_fn"))
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = sums.select(
        *by, "rows", _ratio(F.col("_correct"), F.col("rows")).alias("accuracy"),
        F.when(F.col("rows") > 0, F.sqrt(F.col("_sq") / F.col("rows"))).otherwise(F.lit(0.0)).alias("rmse"),
        precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def weighted_metrics(df: DataFrame, classes: list[int], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: ``rows, accuracy`` and precision, recall, F1 averaged over ``classes`` weighted by true counts."""
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    aggs = [F.count("*").alias("rows"), F.sum(F.when(y == p, 1).otherwise(0)).alias("_correct")]
    for k in classes:
        aggs += [F.sum(F.when((y == k) & (p == k), 1).otherwise(0)).alias(f"_tp{k}"),
                 F.sum(F.when(p == k, 1).otherwise(0)).alias(f"_pred{k}"),
                 F.sum(F.when(y == k, 1).otherwise(0)).alias(f"_true{k}")]
    sums = df.agg(*aggs)
    wp, wr, wf = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for k in classes:
        prec = _ratio(F.col(f"_tp{k}"), F.col(f"_pred{k}"))
        rec = _ratio(F.col(f"_tp{k}"), F.col(f"_true{k}"))
        f1 = _ratio(2 * prec * rec, prec + rec)
        weight = _ratio(F.col(f"_true{k}"), F.col("rows"))
        wp, wr, wf = wp + weight * prec, wr + weight * rec, wf + weight * f1
    return sums.select("rows", _ratio(F.col("_correct"), F.col("rows")).alias("accuracy"),
                       wp.alias("weighted_precision"), wr.alias("weighted_recall"), wf.alias("weighted_f1"))


def save_model(model: PipelineModel, path: str) -> None:
    """Publish a fitted model (overwriting an earlier one at ``path``)."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
