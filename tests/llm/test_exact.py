import hashlib
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from fleetlake.llm.exact import exact_groups
from tests.llm.samples import documents, odd_texts, same_rows, stored_texts


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return out


@pytest.mark.parametrize("rows", [odd_texts(), [], stored_texts(), [(i, "same") for i in range(500)] + [(None, "other")]], ids=["odd", "empty", "stored", "hot"])
def test_groups_of_equal_texts(spark, rows):
    same_rows(exact_groups(documents(spark, rows)), brute_force(rows))


def test_a_group_that_spans_many_ranges(spark):
    rows = [(i, "x" * 2000 if i % 3 else f"text {i}") for i in range(3000)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        same_rows(exact_groups(documents(spark, rows)), brute_force(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_only_whole_texts_decide(spark, monkeypatch):
    """Texts with a long common beginning and, made up for this test, one digest for all."""
    rows = [(i, "the same beginning " * 9 + str(i % 40)) for i in range(2000)]
    expected = [row[:4] for row in brute_force(rows)]
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.lit("digest"))
    same_rows(exact_groups(documents(spark, rows)).drop("text_sha256"), expected)
