import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm.lines import drop_repeated_lines, line_bitmaps
from tests.llm.samples import documents, odd_texts, same_rows, stored_texts

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}
LEAST = -(1 << 63)


def brute_force(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(LOWER)].add(LEAST if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(BLANKS).translate(LOWER)
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == (LEAST if doc_id is None else doc_id):
                kept.append(line)
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


HOT = [(i, f"own text of {i}\nA line that every document has\nA line that every document has\n") for i in range(700)]


@pytest.mark.parametrize("rows", [odd_texts(), [], stored_texts(), HOT], ids=["odd", "empty", "stored", "hot"])
@pytest.mark.parametrize("merge_ranges", ["true", "false"])
def test_repeated_lines_stay_in_the_last_document(spark, rows, merge_ranges):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_ranges)
    try:
        kept = drop_repeated_lines(documents(spark, rows)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
        same_rows(kept, brute_force(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_bitmaps_mark_dropped_lines(spark):
    rows = {r.doc_id: r for r in line_bitmaps(documents(spark, HOT[:5])).collect()}
    assert rows[4].keep_bitmap is None and rows[4].n_dropped == 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(rows[0].keep_bitmap), np.uint8), count=4)
    assert bits.tolist() == [1, 0, 0, 1] and rows[0].n_dropped == 2
