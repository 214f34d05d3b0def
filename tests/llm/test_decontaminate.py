import hashlib
import re

import pytest

from fleetlake.llm.decontaminate import find_benchmark_text
from tests.llm.samples import documents, odd_texts, same_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(rows, items):
    windows = {}
    for item, text in items:
        own = words(text)
        length = min(13, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + length]), set()).add(str(item))
    out = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if names := windows.get(tuple(own[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    return out


@pytest.mark.parametrize("block_chars", [8_000_000, 300])
def test_windows_of_benchmark_items(spark, block_chars):
    rows = odd_texts()
    texts = [t for _, t in rows if t]
    long = max(texts, key=len)
    items = [(i, " ".join(t.split()[3:40])) for i, t in enumerate(texts[:12])]
    items += [(100, long[50:400].upper()), (101, None), (102, ""), (103, "..."), (104, "ß"), (105, "w3, w4"), (9, "w1 w2"), (9, "w1 w2"), (106, "w1;W2"), (107, "ab ab ab")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    found = find_benchmark_text(documents(spark, rows), benchmark, block_chars=block_chars).select(columns)
    same_rows(found, brute_force(rows, items))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(documents(spark, []), none).count() == 0
    row = find_benchmark_text(documents(spark, [(1, "Some words")]), none).first()
    assert (row.n_words, row.n_hit, row.contaminated, row["items"]) == (2, 0, False, [])
