"""From stored documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it
keeps, with the columns that it was given; the last one returns the places of
their pieces in the sequences. Between stages the documents are written and
read again, so each stage runs once and the loss of an executor costs at most
the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontaminate, jobs, lines, packing, quality, similar
from fleetlake.sources.workspace import materialize


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with the key by which the operators tell rows apart, and the name of its column."""
    key = _free_name(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", F.coalesce("text", F.lit("")))), key


def keep_fit_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for toxic or of low quality.

    A null text is graded like an empty one. Repeated rows get the same grade, so all stay or all go.
    """
    model = quality.train_grades(jobs.table(spark, folder, "documents"), jobs.ratings(spark, folder))
    return docs.where(quality.grade_scores(model)["tail"] >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that recur across documents, and count characters anew.

    Every row stays, repeated ones too. A null text stays null.
    """
    keyed, key = _keyed(docs)
    shorter = _free_name(docs, "kept_text")
    found = lines.drop_repeated_lines(docs).where("n_dropped > 0").dropDuplicates(["row_key"])
    text = F.coalesce(shorter, "text")
    joined = keyed.join(found.select(F.col("row_key").alias(key), F.col("text").alias(shorter)), key, "left")
    return joined.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays. Different texts under that
    smallest id all stay, as do those without an id in a group that has none.
    Documents without words are in no group and stay.
    """
    keyed, key = _keyed(docs)
    kept = similar.near_duplicate_groups(docs).where("doc_id <=> component_id").select(F.col("row_key").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a notable share of benchmark text.

    Documents without words, null texts among them, stay. Repeated rows all stay or all go.
    """
    keyed, key = _keyed(docs)
    found = decontaminate.find_benchmark_text(docs, jobs.table(spark, folder, "benchmark"))
    return keyed.join(found.where("contaminated").select(F.col("row_key").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in training sequences; a null or empty text takes one token, repeated rows are packed each."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_fit_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
