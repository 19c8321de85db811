"""Queries preparing and exploring the two labelled corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.functions.labels import class_index, sentiment_class
from threadlens.operators import corpus as ops
from threadlens.operators.filters import drop_incomplete
from threadlens.operators.sampling import sample_rows, shuffle_rows, stratified_split
from threadlens.operators.scoring import score_tone
from threadlens.plans import common
from threadlens.schemas import SENTIMENT_CORPUS_SCHEMA, TOXICITY_CORPUS_SCHEMA
from threadlens.sources.exports import export_clean_text, read_clean_text
from threadlens.sources.tables import spread_for_text


def _with_schema(df: DataFrame, schema) -> DataFrame:
    """The columns of ``schema``, cast to its types: the corpus layout is fixed, never inferred."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity corpus with its explicit schema, spread over enough tasks for per-row text work."""
    return spread_for_text(_with_schema(common.table(spark, tables_dir, "toxicity_corpus"), TOXICITY_CORPUS_SCHEMA))


def sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tone corpus with its explicit schema, spread over enough tasks for per-row text work."""
    return spread_for_text(_with_schema(common.table(spark, tables_dir, "sentiment_corpus"), SENTIMENT_CORPUS_SCHEMA))


def cleaned_training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity texts reduced to lower-case ASCII letters, digits and whitespace."""
    return ops.cleaned_text(toxicity(spark, tables_dir))


def stop_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned toxicity texts without stop words, rejoined with single spaces."""
    return ops.without_stop_words(cleaned_training_text(spark, tables_dir), common.stop_words(spark, tables_dir))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and lengths of each cleaned toxicity text."""
    return ops.words_and_lengths(cleaned_training_text(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of the cleaned toxicity corpus, stop words included."""
    words = token_lengths(spark, tables_dir).filter(F.col("words").isNotNull())
    return ops.word_counts(words)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words, ties by word."""
    return ops.ranked_words(word_counts(spark, tables_dir), 10).select("rank", "word", "n")


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most frequent non-stop words, weighted by the top count."""
    return ops.term_weights(stop_word_removal(spark, tables_dir), 200)


def complete_corpus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity rows with both comment and label."""
    return drop_incomplete(toxicity(spark, tables_dir), ["comment", "label"])


def short_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared, labelled toxicity texts under 200 characters: the training set."""
    return ops.short_texts(stop_word_removal(spark, tables_dir), 200).select("row_id", "text", "label",
                                                                             "n_chars")


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten bins over all cleaned lengths, thirty over the short training texts."""
    every = ops.length_histogram(token_lengths(spark, tables_dir), "all", 10)
    short = ops.length_histogram(short_training_texts(spark, tables_dir), "short", 30)
    return every.unionByName(short)


def sentiment_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone labels mapped to -1, 0, 1 by sign, and to class indices 0, 1, 2."""
    rows = sentiment(spark, tables_dir).filter(F.col("label").isNotNull())
    return rows.select("row_id", "label", sentiment_class("label").alias("sentiment"),
                       class_index("label").alias("class_index"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class at three preparation stages: raw toxicity rows, short training texts, tone classes."""
    raw = ops.label_counts(toxicity(spark, tables_dir), "label")
    short = ops.label_counts(short_training_texts(spark, tables_dir), "label")
    bucketed = ops.label_counts(sentiment_classes(spark, tables_dir), "sentiment")
    parts = [(raw, "toxicity", "raw"), (short, "toxicity", "short"), (bucketed, "sentiment", "bucketed")]
    out = None
    for df, corpus, stage in parts:
        df = df.select(F.lit(corpus).alias("corpus"), F.lit(stage).alias("stage"),
                       F.col("label").cast("int").alias("label"), "rows")
        out = df if out is None else out.unionByName(df)
    return out


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and non-null count per column of both corpora."""
    columns = ["row_id", "comment", "label"]
    return ops.profile(toxicity(spark, tables_dir), "toxicity", columns).unionByName(
        ops.profile(sentiment(spark, tables_dir), "sentiment", columns))


def clean_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned toxicity texts with their row index, and read the file back."""
    cleaned = cleaned_training_text(spark, tables_dir).filter(F.col("comment_clean").isNotNull())
    path = new_run_dir(spark, "clean-text-export")
    export_clean_text(cleaned.select("row_id", "comment_clean"), path)
    return read_clean_text(spark, path)


def corpus_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five toxicity rows picked by a seeded hash (seed 42)."""
    return sample_rows(toxicity(spark, tables_dir), "row_id", 5, 42)


def corpus_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tone corpus in a seeded random order (seed 25), with positions 1..n."""
    return shuffle_rows(sentiment(spark, tables_dir), "row_id", 25)


def toxicity_data_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short training texts split into holdout, train, validation and test, per class exactly."""
    short = short_training_texts(spark, tables_dir)
    return stratified_split(short, "row_id", "label", 42, holdout=True).select("row_id", "label", "split")


def prepared_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone corpus cleaned, stop words removed, incomplete rows dropped, with ``class_index``."""
    rows = sentiment(spark, tables_dir).filter(F.col("comment").isNotNull() & F.col("label").isNotNull())
    cleaned = ops.cleaned_text(rows)
    prepared = ops.without_stop_words(cleaned, common.stop_words(spark, tables_dir))
    return prepared.withColumn("class_index", class_index("label"))


def sentiment_data_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared tone corpus split 80/10/10 per class exactly (seed 42)."""
    rows = sentiment(spark, tables_dir).filter(F.col("comment").isNotNull() & F.col("label").isNotNull())
    rows = rows.withColumn("class_index", class_index("label"))
    return stratified_split(rows, "row_id", "class_index", 42).select("row_id", "class_index", "split")


def token_id_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short training texts as token ids of the corpus vocabulary (0 padding, 1 unknown)."""
    vocab = ops.vocabulary(word_counts(spark, tables_dir), first_id=2)
    return ops.encode_tokens(short_training_texts(spark, tables_dir), vocab)


def padded_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids cut or padded to one common length, with an attention mask."""
    return ops.pad_examples(token_id_examples(spark, tables_dir), 512)


def _scored_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sentiment(spark, tables_dir).select("row_id", "comment")
    return score_tone(rows, "comment", common.lexicon(spark, tables_dir), ["row_id"])


def compound_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-adjusted compound tone of every labelled tone text, from the lexicon table."""
    return _scored_sentiment(spark, tables_dir).select("row_id", "compound")


def polarity_subjectivity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean polarity and subjectivity over lexicon hits of every labelled tone text."""
    return _scored_sentiment(spark, tables_dir).select("row_id", "polarity", "subjectivity")
