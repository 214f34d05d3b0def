import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm.suffixes import drop_repeated_bytes, repeated_starts, suffix_order
from tests.llm.samples import documents, odd_texts, same_rows, stored_texts


def brute_force(rows, width=400):
    texts = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(data[i : i + width] for _, data in texts for i in range(len(data) - width + 1))
    out = []
    for doc_id, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - width + 1):
            if starts[data[i : i + width]] > 1:
                gone[i : i + width] = True
        spans = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2])))
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


COMMON = "".join(f"common {i} " for i in range(60))
HOT = [(i, f"{i * 7919} own {i} {COMMON} end {i % 7} of {i}") for i in range(150)]


@pytest.mark.parametrize("most_contents", [500, 3])
@pytest.mark.parametrize("rows", [odd_texts(), [], stored_texts()[:120], HOT], ids=["odd", "empty", "stored", "hot"])
def test_repeated_bytes_go(spark, rows, most_contents):
    found = drop_repeated_bytes(documents(spark, rows), most_contents=most_contents)
    same_rows(found.drop("kept"), brute_force(rows))


@pytest.mark.parametrize("letters, size", [("a", 50), ("ab", 300), ("abcdefgh", 2000)])
def test_suffix_order_is_sorted(letters, size):
    text = "".join(random.Random(size).choices(letters, k=size)).encode()
    order = suffix_order(np.frombuffer(text, np.uint8), size).tolist()
    assert order == sorted(range(size), key=lambda i: text[i:])


def test_repeats_inside_one_string_and_between_strings():
    found = repeated_starts([b"xabcabcy", b"zzabc", b"ab"], 3)
    assert [f.tolist() for f in found] == [[1, 4], [2], []]
