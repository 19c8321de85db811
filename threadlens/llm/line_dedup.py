"""Repeated runs of lines, found by winnowing over line hashes.

From every line starts a window: the shortest run of lines that holds
``min_words`` words.  The smallest line hash in a window is its fingerprint.
Two texts that share a run of ``min_words`` words share a whole window, so
they share its fingerprint: a window whose fingerprint occurs once in the
corpus cannot repeat and is dropped early.  The rest are matched by content.
Windows that end at each line extend every match back and forth to the full
repeated run.  All of it is joins and windows over line hashes; text is moved
once, to write the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.storage import small_side, stored
from threadlens.operators.columns import with_columns_once

# Splits before each line that has a visible character; blank lines stay with the line before them.
LINE_STARTS = r"(?<=\n)(?=[^\S\n]*\S)"
_BLANKS = " \t\r\n\f\u000b"


def _document(row_id: Column, text: Column) -> Column:
    return F.struct(row_id.alias("id"), F.xxhash64(text).alias("text"))


def _pieces(text: Column) -> Column:
    return F.split(text, LINE_STARTS)


def repeated_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = 50) -> DataFrame:
    """Runs of lines with at least ``min_words`` words that were seen earlier.

    Earlier means a smaller id, or a line further up in the same document.
    Returns one row per document with such runs: ``_doc`` (id and text hash)
    and ``repeated``, the places of the repeated lines among the pieces.
    """
    pieces = docs.filter(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        _document(F.col(id_column), F.col(text_column)).alias("_doc"),
        F.posexplode(_pieces(F.col(text_column))).alias("_pos", "_piece"))
    line = F.unhex(F.md5(F.btrim("_piece", F.lit(_BLANKS)).cast("binary")))
    lines = pieces.select("_doc", "_pos", line.alias("_line"), F.regexp_count("_piece", F.lit(r"\S+")).alias("_words"))
    lines = lines.filter("_words > 0").repartition("_doc").distinct()

    upto = Window.partitionBy("_doc").orderBy("_pos")
    placed = lines.withColumn("_end", F.sum("_words").over(upto)).withColumn("_start", F.col("_end") - F.col("_words"))
    reach = min_words - 1
    windows = []
    for edge, low, high in (("_start", 0, reach), ("_end", -reach, 0)):
        frame = Window.partitionBy("_doc").orderBy(edge).rangeBetween(low, high)
        found = placed.select(
            "_doc", F.sum("_words").over(frame).alias("_held"),
            F.min("_pos").over(frame).alias("_from"), F.max("_pos").over(frame).alias("_to"),
            F.min(F.struct(F.xxhash64("_line").alias("line"), "_pos")).over(frame).alias("_print"),
            F.collect_list("_line").over(frame).alias("_held_lines"))
        windows.append(found.filter(F.col("_held") >= min_words).select(
            "_doc", "_from", "_to", "_print",
            F.struct(F.xxhash64("_held_lines").alias("a"), F.xxhash64(F.lit(1), "_held_lines").alias("b")).alias("_content")))
    windows = stored(windows[0].unionByName(windows[1]), "line-windows")

    place = F.struct("_doc", "_print._pos")
    prints = windows.groupBy("_print.line").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    prints = stored(prints.filter("_first <> _last").select("line"), "repeated-prints")
    likely = windows.join(small_side(prints), F.col("_print.line") == F.col("line"), "left_semi") \
                    .select("_doc", "_from", "_to", "_content")

    at = F.struct("_doc", "_from")
    firsts = likely.groupBy("_content").agg(F.min(at).alias("_first"), F.max(at).alias("_last")) \
                   .filter("_first <> _last").drop("_last")
    later = likely.join(firsts, "_content").filter(at > F.col("_first"))
    runs = later.groupBy("_doc", "_from").agg(F.max("_to").alias("_to"))
    places = F.flatten(F.collect_list(F.sequence("_from", "_to")))
    return runs.groupBy("_doc").agg(F.array_distinct(places).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                        min_words: int = 50) -> DataFrame:
    """The documents without lines that repeat an earlier run of at least ``min_words`` words.

    Returns the id, the remaining text, ``n_lines`` and ``n_removed`` for every
    input row.  The first occurrence of a run stays, so each line survives
    somewhere; a document that is a copy as a whole becomes empty.  Shorter
    runs stay.  A line is compared without the white space around it, and the
    blank lines after it go with it.  Null texts stay null with no lines; rows
    without an id are left as they are.  Equal rows count as one document.
    """
    runs = repeated_runs(docs, id_column=id_column, text_column=text_column, min_words=min_words)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    both = rows.withColumn("_doc", _document(F.col("_id"), F.col("_text"))).join(runs, "_doc", "left")
    both = with_columns_once(both, {"_pieces": F.coalesce(_pieces(F.col("_text")), F.array())})
    count = F.size("_pieces")
    kept = F.array_except(F.sequence(F.lit(0), count - 1), F.col("repeated"))
    left = F.array_join(F.transform(kept, lambda i: F.get("_pieces", i)), "")
    return both.select(
        F.col("_id").alias(id_column),
        F.when(F.col("repeated").isNull(), F.col("_text")).otherwise(left).alias(text_column),
        count.cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"))
