"""Mix sources to target weights.

The mix is a row of slots, each for one block of words of one source.  A van
der Corput sequence deals the slots: its points fall evenly over the cumulated
weights of the sources, so at any moment of training each source has had
nearly its share.  Each source's documents are put in a seeded random order and
cut into blocks of equal words; the n-th slot of a source takes its n-th block,
and the order starts over after the last document.  A source's last block ends
where its target does, so even a tiny source meets its target to the word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 4_096
# Rows that one task orders.
ROWS_PER_BUCKET = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """A row per source: its size in words and its target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by weight.  No target exceeds ``max_repeats`` times its
    source; the excess is shared by weight among the others until none is above.
    """
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = totals.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * float(max_repeats))
    # Sources fill up in the order of cap by weight.  With the first i full, the
    # rest share what is left at one level a unit of weight; the level rises while
    # full sources are taken out and falls once others are, so the largest counts.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) \
        / F.sum("_weight").over(rest)
    levels = weighed.withColumn("_level", level).withColumn("_level", F.max("_level").over(everyone))
    return levels.select("_source", "source_size",
                         F.least("_most", F.col("_level") * F.col("_weight")).alias("target"))


def _running(df: DataFrame, bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its source, bucket by bucket.

    A window covers one bucket; what lies in the source's earlier buckets is
    added from the table of bucket sums, so a hot source is spread like others.
    """
    staged = df.withColumns({"_bucket": bucket, "_value": value})
    sums = staged.groupBy("_key", "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_key", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_key", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = staged.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return placed.join(sums, ["_key", "_bucket"]).withColumn(name, F.col("_offset") + F.col("_inside")) \
                 .drop("_bucket", "_value", "_offset", "_inside")


def _bucket_bits(rows: int) -> int:
    """How many leading bits name a bucket, so that ``rows`` rows fill buckets of bounded size."""
    return max(0, math.ceil(math.log2(max(1, rows / ROWS_PER_BUCKET))))


def source_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Deal the slots of the mix: ``slot``, the source's ``_key`` and ``_block``, its rank among that source's slots.

    ``targets`` has a row per source with ``_key`` and ``_words``.  A source gets
    a slot for each block, a last and shorter one included.  With room for a power
    of two of points, slot number and point have the same bits in opposite order.
    Points beyond the last source stay unused, so slot numbers have gaps.
    """
    earlier = Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    shares = targets.withColumn("_blocks", F.ceil(F.col("_words") / block_words)).filter("_blocks > 0") \
                    .withColumn("_first", F.coalesce(F.sum("_blocks").over(earlier), F.lit(0)))
    total = shares.agg(F.sum("_blocks")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    # In two steps, so that no row holds all slots of a large source.
    runs = shares.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1, F.lit(ROWS_PER_BUCKET).cast("long")))) \
                 .repartition("_key", "_run")
    points = runs.select("_key", F.explode(F.sequence(
        F.col("_first") + F.col("_run"),
        F.col("_first") + F.least(F.col("_blocks"), F.col("_run") + ROWS_PER_BUCKET) - 1)).alias("_point"))
    slots = points.select("_key", F.conv(F.reverse(F.lpad(F.bin("_point"), bits, "0")), 2, 10).cast("long").alias("slot"))
    bucket = F.shiftright("slot", max(0, bits - _bucket_bits(total)))
    return _running(slots, bucket, [F.col("slot")], F.lit(1), "_block")


def _laid_out(docs: DataFrame, weights: tuple[float, ...], max_repeats: int, seed: int, id_column: str,
              text_column: str, source_column: str) -> DataFrame:
    """Each document with its source's target and its first word's place, ``_start``, in the source's random order."""
    sizes = stored(docs.select(
        F.col(id_column).alias("_id"), F.col(source_column).alias("_source"), F.monotonically_increasing_id().alias("_row"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "document-sizes")

    # Null is a source too; a plain join key stands for it.
    key = F.coalesce(F.concat(F.lit("="), F.col("_source")), F.lit(""))
    targets = stored(source_targets(sizes, weights, max_repeats).withColumn("_key", key), "source-targets")

    # Top bits of the hash are the bucket, so buckets follow the order of the hash.
    bits = _bucket_bits(sizes.count())
    shuffled = sizes.withColumns({"_key": key, "_hash": F.xxhash64(F.lit(seed), "_id")})
    bucket = F.shiftright("_hash", 64 - bits) if bits else F.lit(0)
    laid = _running(shuffled, bucket, [F.col("_hash"), F.col("_id"), F.col("size")], F.col("size"), "_start")
    return stored(laid.drop("_hash").join(targets.drop("_source"), "_key").withColumn("_words", F.round("target").cast("long")),
                  "shuffled-documents")


def _pieces(laid: DataFrame, block_words: int) -> DataFrame:
    """The parts of documents that fill the slots, with the columns of ``laid``."""
    slots = source_slots(laid.groupBy("_key").agg(F.first("_words").alias("_words")), block_words)
    # A document comes once in each pass over its source, as far as the target reaches.
    passes = laid.filter("size > 0 AND _start < _words").withColumn("_pass", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_words") - F.col("_start") - 1) / F.col("source_size")))))
    placed = passes.withColumn("_from", F.col("_pass") * F.col("source_size") + F.col("_start")) \
                   .withColumn("_to", F.least("_words", F.col("_from") + F.col("size")))
    cut = placed.withColumn("_block", F.explode(F.sequence(
        F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words))))
    begin = F.greatest("_from", F.col("_block") * block_words)
    return cut.join(slots, ["_key", "_block"]).withColumns({
        "first_word": begin - F.col("_from"), "words": F.least("_to", (F.col("_block") + 1) * block_words) - begin})


def mix_schedule(docs: DataFrame, *, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = 3, seed: int = 7,
                 block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source") -> DataFrame:
    """The mix in its order of training: which words of which document fill each slot.

    Returns a row per piece of a document: ``slot``, the id, ``first_word`` (from
    0, within the document) and ``words``.  Sort by ``slot`` to read the mix; the
    numbers have gaps.  Texts without words have no piece, and a long text is
    spread over as many slots as it fills.
    """
    laid = _laid_out(docs, weights, max_repeats, seed, id_column, text_column, source_column)
    return _pieces(laid, block_words).select("slot", F.col("_id").alias(id_column), "first_word", "words")


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = 3,
                seed: int = 7, block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns one row per input row: the id, ``size`` (its words), ``source_size``,
    ``target`` (of its source) and ``taken``.  A target may end within a document,
    so ``taken`` need not be a multiple of ``size``; it never exceeds
    ``max_repeats`` times the size.  Null texts have size 0 and nothing is
    taken of them.  The seed and the data alone decide the result.
    """
    laid = _laid_out(docs, weights, max_repeats, seed, id_column, text_column, source_column)
    taken = _pieces(laid, block_words).groupBy("_row").agg(F.sum("words").alias("taken"))
    return laid.join(taken, "_row", "left").select(
        F.col("_id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
