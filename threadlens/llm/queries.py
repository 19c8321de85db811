"""Named queries over the stored tables of a training corpus; each returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.llm.byte_pairs import encode_documents
from threadlens.llm.decontamination import benchmark_overlaps
from threadlens.llm.exact_dedup import exact_duplicates, folded
from threadlens.llm.html_text import extract_main_text
from threadlens.llm.language_id import identify_language, train_language_model
from threadlens.llm.line_dedup import drop_repeated_lines
from threadlens.llm.mixing import mix_sources
from threadlens.llm.near_duplicates import near_duplicates
from threadlens.llm.pii import find_personal_data, train_pii_model
from threadlens.llm.storage import stored
from threadlens.llm.token_alignment import align_texts, link_agreement
from threadlens.llm.warc import read_archive, write_archive
from threadlens.sources.tables import read_table


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records with their payload digests."""
    path = new_run_dir(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the documents, with the digest of each compared text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), carried={"text_sha256": F.sha2(folded(F.col("text")), 256)})


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one, or itself, already has."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at fixed weights takes of each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).withColumn("held_out", held_out)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what the fixed patterns find."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_pii_model(docs))
    return found.withColumn("base_sha256", F.sha2(F.col("base_spans").cast("binary"), 256)).drop("base_spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def _vocabulary(name: str, folder: str | None) -> bytes:
    """The content of a vocabulary file, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the bytes that come back."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies)
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), ranks, decoded=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_texts(docs, _vocabulary("byte_bpe_50k.json", vocabularies), _vocabulary("piece_bpe_32k.model", vocabularies))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return link_agreement(docs, stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-texts"))
