"""Training, selecting, evaluating and publishing the toxicity and tone classifiers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.config import shared_dir
from threadlens.functions.labels import top_label, is_toxic_label
from threadlens.functions.text import clean_training_text, drop_words, remove_stop_words, scoring_tokens, split_single_spaces, split_words
from threadlens.operators import models as ml
from threadlens.operators.drift import vocabulary_drift
from threadlens.operators.enrich import VERSION_KEY, latest_per_key, with_event_time
from threadlens.operators.lookup import lookup_side
from threadlens.operators.sampling import shuffle_rows
from threadlens.plans import common, corpus
from threadlens.sources.tables import stored, tables_version

_FITTED: dict = {}
# The toxicity model published last by this application, per training data.
_PUBLISHED: dict = {}


def _training_version(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Changes when a table that the model learns from is replaced, so that no old model is used for new data."""
    return tables_version(spark, tables_dir, [f"{kind}_corpus", "stop_words"])


def _memo_key(spark: SparkSession, tables_dir: str, kind: str) -> tuple:
    return (spark.sparkContext.applicationId, _training_version(spark, tables_dir, kind), kind)


def published_model_path(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Where the chosen model trained on ``tables_dir`` is published in the shared folder."""
    return os.path.join(shared_dir(spark), "published-models", f"{kind}-{_training_version(spark, tables_dir, kind)}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def toxicity_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short training texts with their split (holdout, train, validation, test)."""
    short = corpus.short_training_texts(spark, tables_dir)
    splits = corpus.toxicity_data_split(spark, tables_dir).select("row_id", "split")
    return short.join(splits, "row_id")


def toxicity_training(spark: SparkSession, tables_dir: str) -> dict:
    """Export the cleaned texts, fit the candidates on train, choose by validation log loss, publish.

    Memoised per application and folder, so the queries sharing one training
    run (selection, predictions, lift, flags) fit the candidates once.
    """
    key = _memo_key(spark, tables_dir, "toxicity")
    if key in _FITTED:
        return _FITTED[key]
    corpus.clean_text_export(spark, tables_dir)
    data = toxicity_splits(spark, tables_dir).cache()
    train = data.filter(F.col("split") == "train")
    validation = data.filter(F.col("split") == "validation")
    models = ml.fit_candidates(train, "text", "label", ml.TOXICITY_CANDIDATES, "binomial")
    selection = ml.select_best(models, validation, "text", "label", binary=True).cache()
    chosen = selection.filter("chosen").select("candidate").first()["candidate"]
    model = models[chosen]
    publish_toxicity_model(spark, tables_dir, model)
    result = {"models": models, "selection": selection, "chosen": chosen, "model": model, "data": data}
    _FITTED[key] = result
    return result


def publish_toxicity_model(spark: SparkSession, tables_dir: str, model) -> None:
    """Put ``model`` where the comment stream loads its toxicity model, in place of an earlier one."""
    ml.save_model(model, published_model_path(spark, tables_dir, "toxicity"))
    _PUBLISHED[_memo_key(spark, tables_dir, "toxicity")] = model


def published_toxicity_model(spark: SparkSession, tables_dir: str):
    """The published toxicity model: loaded if present, otherwise trained and published."""
    key = _memo_key(spark, tables_dir, "toxicity")
    if key in _PUBLISHED:
        return _PUBLISHED[key]
    path = published_model_path(spark, tables_dir, "toxicity")
    if _exists(spark, path):
        return ml.load_model(path)
    return toxicity_training(spark, tables_dir)["model"]


def toxicity_scorer(model, stop_words: list[str]):
    """A callable adding ``prob_toxic`` from a raw text column, prepared exactly as training text."""
    def score(df: DataFrame, text: str) -> DataFrame:
        prepared = df.withColumn("_toxicity_input", remove_stop_words(clean_training_text(text), stop_words))
        return ml.toxic_probability(prepared, model, "_toxicity_input").drop("_toxicity_input")
    return score


def published_toxicity(spark: SparkSession, tables_dir: str):
    """Scorer of the published toxicity model, for the comment enrichment."""
    return toxicity_scorer(published_toxicity_model(spark, tables_dir), common.stop_word_list(spark, tables_dir))


def _predictions(df: DataFrame, model) -> DataFrame:
    scored = ml.toxic_probability(df, model, "text")
    return scored.withColumn("prediction", (F.col("prob_toxic") > F.lit(0.5)).cast("int"))


def toxicity_classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, choose and publish the toxicity classifier; metrics on validation, test and holdout."""
    run = toxicity_training(spark, tables_dir)
    out = None
    for split in ("validation", "test", "holdout"):
        rows = _predictions(run["data"].filter(F.col("split") == split), run["model"])
        metrics = ml.binary_metrics(rows).select(F.lit(split).alias("split"), "*")
        out = metrics if out is None else out.unionByName(metrics)
    return out


def toxicity_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation log loss and accuracy of each toxicity candidate, and the chosen one."""
    return toxicity_training(spark, tables_dir)["selection"]


def toxicity_training_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the toxicity classifier in five rounds and publish the best one; each round's metrics on validation.

    The rounds are saved under the shared folder by the version of the training
    tables, so a stopped run is resumed and a finished one is only evaluated.
    """
    data = stored(toxicity_splits(spark, tables_dir).filter(F.col("split").isin("train", "validation")), "training-texts")
    train, validation = [data.filter(F.col("split") == split) for split in ("train", "validation")]
    setting = ml.TOXICITY_ROUND
    folder = os.path.join(shared_dir(spark), "training-rounds", f"{setting.name}-{_training_version(spark, tables_dir, 'toxicity')}")
    models = ml.train_in_rounds(train, "text", "label", folder, candidate=setting)
    metrics = stored(ml.round_metrics(models, validation, "text", "label"), "round-metrics")
    publish_toxicity_model(spark, tables_dir, models[metrics.filter("chosen").first()["round"] - 1])
    return metrics.select("round", F.lit(train.count()).cast("long").alias("train_rows"), F.col("rows").alias("validation_rows"), "log_loss",
                          "accuracy", "rmse", "precision", "recall", "f1", "chosen")


def toxicity_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen model's toxic probability and prediction for the test and holdout rows."""
    run = toxicity_training(spark, tables_dir)
    rows = run["data"].filter(F.col("split").isin("test", "holdout"))
    return _predictions(rows, run["model"]).select("row_id", "split", "label", "prob_toxic", "prediction")


def toxicity_errors_by_negation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics on the test and holdout texts by the negators in the original comment: none, one, or two and more."""
    predicted = toxicity_holdout_predictions(spark, tables_dir)
    negators = common.lexicon(spark, tables_dir).filter("kind = 'negator'").select(F.col("term").alias("_token"))
    comments = corpus.toxicity(spark, tables_dir).select("row_id", F.explode(scoring_tokens("comment")).alias("_token"))
    counts = comments.withColumn("_token", F.lower("_token")).join(lookup_side(negators), "_token").groupBy("row_id").agg(F.count("*").alias("_n"))
    grouped = predicted.join(counts, "row_id", "left").withColumn("negators", F.least(F.coalesce("_n", F.lit(0)), F.lit(2)).cast("int"))
    return ml.binary_metrics(grouped, by=("negators",)).drop("rmse")


def toxicity_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's comments have moved from the texts the toxicity model learned from, to decide when to retrain."""
    known = corpus.short_training_texts(spark, tables_dir).select(F.explode(split_single_spaces("text")).alias("word"))
    latest = latest_per_key(with_event_time(common.valid_comments(spark, tables_dir)), VERSION_KEY).filter("body IS NOT NULL")
    words = drop_words(split_words(clean_training_text("body")), common.stop_word_list(spark, tables_dir))
    live = stored(latest.select(F.to_date("api_timestamp").alias("day"), words.alias("words")), "live-words")
    return vocabulary_drift(live, stored(known.groupBy("word").agg(F.count("*").alias("n")), "known-words"))


def accuracy_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the train majority class versus the trained model."""
    run = toxicity_training(spark, tables_dir)
    data = run["data"]
    majority = (data.filter(F.col("split") == "train").groupBy("label").count()
                .orderBy(F.col("count").desc(), F.col("label").asc()).limit(1).select("label").scalar())
    test = data.filter(F.col("split") == "test")
    before = test.withColumn("prediction", F.coalesce(majority, F.lit(0)))
    after = _predictions(test, run["model"])
    parts = [ml.binary_metrics(rows).select(F.lit(stage).alias("stage"), "rows", "accuracy", "f1")
             for stage, rows in (("before", before), ("after", after))]
    both = parts[0].unionByName(parts[1])
    whole = Window.partitionBy()
    lift = (F.max(F.when(F.col("stage") == "after", F.col("accuracy"))).over(whole)
            - F.max(F.when(F.col("stage") == "before", F.col("accuracy"))).over(whole))
    return both.withColumn("lift", lift)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of a keyword stand-in predictor: a token equal to a strongly negative lexicon term."""
    rows = corpus.complete_corpus_rows(spark, tables_dir)
    terms = (common.lexicon(spark, tables_dir).filter((F.col("kind") == "term") & (F.col("valence") <= -2.0))
             .select(F.col("term").alias("_token")))
    tokens = rows.select("row_id", F.explode(split_words(clean_training_text("comment"))).alias("_token"))
    flagged = tokens.join(lookup_side(terms), "_token", "left_semi").select("row_id").distinct()
    predicted = rows.join(flagged.withColumn("prediction", F.lit(1)), "row_id", "left") \
                    .withColumn("prediction", F.coalesce("prediction", F.lit(0)))
    return ml.binary_metrics(predicted)


def sentiment_training(spark: SparkSession, tables_dir: str) -> dict:
    """Fit the tone candidates on the shuffled train split and choose by validation log loss."""
    key = _memo_key(spark, tables_dir, "sentiment")
    if key in _FITTED:
        return _FITTED[key]
    prepared = corpus.prepared_sentiment(spark, tables_dir)
    splits = corpus.sentiment_data_split(spark, tables_dir).select("row_id", "split")
    data = prepared.join(splits, "row_id").cache()
    parts = {s: shuffle_rows(data.filter(F.col("split") == s), "row_id", 25)
             for s in ("train", "validation", "test")}
    models = ml.fit_candidates(parts["train"], "text", "class_index", ml.SENTIMENT_CANDIDATES, "multinomial")
    selection = ml.select_best(models, parts["validation"], "text", "class_index", binary=False).cache()
    chosen = selection.filter("chosen").select("candidate").first()["candidate"]
    model = models[chosen]
    ml.save_model(model, published_model_path(spark, tables_dir, "sentiment"))
    result = {"models": models, "selection": selection, "chosen": chosen, "model": model, "parts": parts}
    _FITTED[key] = result
    return result


def sentiment_classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and choose the three-class tone classifier; weighted metrics on validation and test."""
    run = sentiment_training(spark, tables_dir)
    out = None
    for split in ("validation", "test"):
        scored = ml.class_probabilities(run["parts"][split], run["model"], "text")
        predicted = scored.withColumn("prediction", ml.argmax_class(F.col("_probs")))
        metrics = ml.weighted_metrics(predicted, [0, 1, 2], "class_index").select(
            F.lit(split).alias("split"), "*")
        out = metrics if out is None else out.unionByName(metrics)
    return out


def comment_toxicity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic probability and flag of every stored comment, from its raw body."""
    latest = latest_per_key(with_event_time(common.valid_comments(spark, tables_dir)), VERSION_KEY)
    scored = published_toxicity(spark, tables_dir)(latest, "body")
    return scored.select("id", "api_timestamp", "prob_toxic",
                         F.when(F.col("body").isNotNull(), F.col("prob_toxic") > F.lit(0.5)).alias("is_toxic"))


def top_label_from_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class score lists of the published model for every labelled text, and the winning label."""
    model = published_toxicity_model(spark, tables_dir)
    stop_words = common.stop_word_list(spark, tables_dir)
    rows = corpus.toxicity(spark, tables_dir).filter(F.col("comment").isNotNull())
    prepared = rows.withColumn("_text", remove_stop_words(clean_training_text("comment"), stop_words))
    scored = ml.class_probabilities(prepared, model, "_text")
    scores = F.transform("_probs", lambda p, i: F.struct(F.concat(F.lit("LABEL_"), i.cast("string")).alias("label"),
                                                          p.alias("score")))
    out = scored.select("row_id", scores.alias("scores"))
    out = out.withColumn("top_label", top_label("scores"))
    return out.withColumn("is_toxic", is_toxic_label("top_label"))
