"""The corpus operators applied to the stored tables of a folder.

Each function takes (spark, folder), reads whole tables, and returns one row
for each document, page or piece, with digests that make results comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import alignment, decontaminate, exact, lines, packing, phrases, quality, similar, suffixes, warc
from fleetlake.sources.tables import scan_parquet
from fleetlake.sources.workspace import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as web archives and return the index of what is read back from them, payloads included."""
    path = f"{new_run_folder(spark, 'archives')}/pages"
    warc.write_warc(table(spark, folder, "pages"), path)
    return warc.page_index(warc.with_stored_payloads(warc.read_warc(spark, path)))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word."""
    return decontaminate.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the labels: 0 toxic, 1 of low quality, 2 fit for training."""
    labels = table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely fit for training than not."""
    documents = table(spark, folder, "documents")
    model = quality.train_grades(documents, ratings(spark, folder))
    graded = quality.with_grades(documents, model)
    return graded.select("doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document, by comparing whole texts."""
    return exact.exact_groups(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document recur elsewhere, and a digest of the lines that stay."""
    kept = lines.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar.near_duplicate_groups(table(spark, folder, "documents")).drop("row_key")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in long byte strings that occur elsewhere, and a digest of the rest."""
    return suffixes.drop_repeated_bytes(table(spark, folder, "documents")).drop("kept")


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of an earlier one, and a digest of the rest."""
    kept = phrases.drop_repeated_phrases(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens that two tokenizers make of each document correspond, and how usual that is in all of them."""
    return alignment.alignment_report(table(spark, folder, "documents"))
