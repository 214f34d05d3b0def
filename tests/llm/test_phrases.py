import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.phrases import drop_repeated_phrases
from tests.llm.samples import documents, odd_texts, regular_words, same_rows, stored_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST = -(1 << 63)


def brute_force(rows, width=13):
    owners = {}
    split = [(LEAST if i is None else i, i, WORD.findall(t or "")) for i, t in rows]
    for order, _, words in split:
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            owners[window] = min(order, owners.get(window, order))
    out = []
    for order, doc_id, words in split:
        gone = set()
        for i in range(len(words) - width + 1):
            if owners[tuple(words[i : i + width])] < order:
                gone.update(range(i, i + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


COMMON = " ".join(f"c{i}" for i in range(30))
HOT = [(i, f"{i} {i + 1} x{i} {COMMON} y{i % 7} {i} z") for i in range(400)]


@pytest.mark.parametrize("most_contents", [500, 3])
@pytest.mark.parametrize("rows", [odd_texts(), [], stored_texts(), HOT], ids=["odd", "empty", "stored", "hot"])
def test_phrases_of_earlier_documents_go(spark, rows, most_contents):
    kept = drop_repeated_phrases(documents(spark, rows), most_contents=most_contents)
    same_rows(kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256)), brute_force(rows))


def test_regular_long_words_are_told_apart(spark):
    rows = [(i, " ".join([*(f"w{k}" for k in range(6)), word, *(f"v{k}" for k in range(6))])) for i, word in enumerate(regular_words())]
    assert drop_repeated_phrases(documents(spark, rows)).agg(F.sum("n_removed")).first()[0] == 0
