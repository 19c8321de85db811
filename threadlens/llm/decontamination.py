"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a stretch of words: marked positions are hashed,
the others are ignored.  A passage whose words were partly replaced still
matches wherever the replacements fall on ignored positions.  The hashes of
the benchmark are joined with those of every position of every document, and
the words around each hit are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import BROADCAST_ROWS, stored
from threadlens.operators.columns import with_columns_once

# Masks that mark 8 words each.  Wherever two words of 13 are replaced, one of them fits between.
MASKS = ("111110111", "1101011111", "11111001011", "111001100111", "110111111")
# For items of fewer words, 6 each: they bear one replaced word of 8 or 9, and two of 10 to 12.
SHORT_MASKS = ("1111011", "11001111", "111111", "11101011", "1110111", "11011011", "1011111", "11111001")
LONG_ITEM = 13
FEWEST_WORDS = 8
LONGEST_MASK = max(len(mask) for mask in MASKS + SHORT_MASKS)
# Places of a document that are compared together.
SECTION = 32


def word_hashes(text: Column) -> Column:
    """Hashes of the words for comparison: lower case, runs of letters and digits; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _masked(words: Column, start: Column, mask: str, number: int) -> Column:
    """Hash of the words that ``mask`` marks from the 0-based ``start`` on."""
    return F.xxhash64(F.lit(number), *[F.get(words, start + i) for i, bit in enumerate(mask) if bit == "1"])


def _seeds(items: DataFrame, masks: list[tuple[int, str]]) -> DataFrame:
    """Each item's seeds: the hash and the place it was taken at."""
    found = []
    for number, mask in masks:
        short = F.col("_length") < LONG_ITEM
        fitting = items.filter(short if mask in SHORT_MASKS else ~short)
        at = fitting.select("_item", "_length", "_item_words",
                            F.explode(F.sequence(F.lit(0), F.col("_length") - len(mask))).alias("_item_at"))
        found.append(at.select(_masked(F.col("_item_words"), F.col("_item_at"), mask, number).alias("_item_seed"),
                               "_item", "_item_at", "_length"))
    return reduce(DataFrame.unionByName, found)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", stretch: int = 13,
                       similarity: float = 0.8, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A document holds one if, at a hit, ``stretch`` words in a row (or the
    whole item, if shorter) agree with the item in at least ``similarity`` of
    their places.  Returns a row per document and item with ``overlaps``, the
    number of sections in which they agree, and ``agreement``, the
    largest share.  At the default stretch and similarity the seeds hit every
    such passage.  Documents without a passage have no row.  Null and empty
    texts hold nothing; items of fewer than eight words are too common to prove
    anything and match nothing; rows without an id are passed over.  Repeated
    rows give one row.

    The benchmark's seeds are broadcast ``broadcast_rows`` at a time; a larger
    benchmark takes more passes over the documents, not more memory.
    """
    items = with_columns_once(benchmark.filter(F.col(item_column).isNotNull()).select(
        F.col(item_column).alias("_item"), F.col(item_text_column).alias("_text")),
        {"_item_words": word_hashes(F.col("_text"))}).drop("_text")
    items = stored(items.withColumn("_length", F.size("_item_words"))
                   .filter(F.col("_length") >= FEWEST_WORDS).distinct(), "benchmark-items")
    masks = list(enumerate(MASKS))
    if not items.filter(F.col("_length") < LONG_ITEM).isEmpty():
        masks += enumerate(SHORT_MASKS, len(MASKS))
    shortest = min(len(mask) for _, mask in masks)
    seeds = stored(_seeds(items, masks), "benchmark-seeds")
    passes = max(1, -(-seeds.count() // broadcast_rows))

    worded = with_columns_once(docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_doc"), F.col(text_column).alias("_text")), {"_words": word_hashes(F.col("_text"))})
    places = worded.withColumn("_size", F.size("_words")).filter(F.col("_size") >= FEWEST_WORDS) \
        .select("_doc", "_words", "_size", F.explode(F.sequence(F.lit(0), F.col("_size") - shortest)).alias("_at"))
    # A mask that runs past the end hashes fewer words, under which no item is filed.
    hashed = places.select("*", F.explode(F.array(*[_masked(F.col("_words"), F.col("_at"), mask, number)
                                                    for number, mask in masks])).alias("_seed"))
    # Hits on one alignment of document and item are compared a section at a time:
    # those in one section ask for the same words, and one row stands for them.
    section = (F.floor(F.col("_at") / SECTION) * SECTION).cast("int")
    shift = F.col("_at") - F.col("_item_at")
    start = F.greatest(section - stretch, shift, F.lit(0))
    end = F.least(section + SECTION + LONGEST_MASK + stretch, F.col("_size"), shift + F.col("_length"))
    hits = []
    for part in range(passes):
        own = F.broadcast(seeds.filter(F.pmod("_item_seed", F.lit(passes)) == part))
        found = hashed.join(own, F.col("_seed") == F.col("_item_seed"))
        hits.append(found.select("_doc", "_item", (start - shift).alias("_from"), (end - start).alias("_span"),
                                 F.slice("_words", start + 1, end - start).alias("_around")))
    around = reduce(DataFrame.unionByName, hits).distinct()

    compared = around.join(items, "_item").withColumn("_same", F.zip_with(
        "_around", F.slice("_item_words", F.col("_from") + 1, F.col("_span")), lambda a, b: (a == b).cast("int")))
    wide = F.least(F.lit(stretch), F.col("_length"))
    shares = F.transform(F.sequence(F.lit(0), F.greatest(F.col("_span") - wide, F.lit(0))), lambda i: F.aggregate(
        F.slice("_same", i + 1, wide), F.lit(0), lambda total, same: total + same) / wide)
    agreed = compared.select("_doc", "_item", F.array_max(shares).alias("_share")).filter(F.col("_share") >= similarity)
    return agreed.groupBy(F.col("_doc").alias(id_column), F.col("_item").alias(item_column)).agg(
        F.count("*").alias("overlaps"), F.max("_share").alias("agreement"))
