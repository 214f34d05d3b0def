import re

from pyspark.sql import functions as F

from fleetlake.llm.fingerprints import ANCHORS, CHAIN, FILLERS, find_similar, fingerprint, likeness, with_spots
from tests.llm.samples import documents, odd_texts, stored_texts


def plain_spots(text: str | None) -> set[str]:
    """The spots of a text, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = set()
    for at, word in enumerate(words[:-1]):
        if word in ANCHORS:
            after = [w for i, w in enumerate(words[at + 1 :], at + 1) if w not in ANCHORS + FILLERS or i == len(words) - 1]
            found.add(" ".join([word, *after[:CHAIN]]))
    return found or ({" ".join(words)} if words else set())


def test_spots_and_likeness_equal_plain_sets(spark):
    texts = [t for _, t in odd_texts()] + [t for _, t in stored_texts()[:60]] + ["the", "the a", "The-Cat, of THE old house is it", "x the "]
    rows = [(i, t, texts[i - 1]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string")
    both = with_spots(with_spots(table), "other", "others").withColumn("alike", likeness(F.col("spots"), F.col("others"))).withColumn("print", fingerprint(F.col("spots")))
    prints = {}
    for row in both.collect():
        a, b = plain_spots(row.text), plain_spots(row.other)
        assert len(row.spots) == len(a), row.text
        assert row.alike == (len(a & b) / len(a | b) if a | b else 1.0)
        assert prints.setdefault(row.print, a) == a
    assert len(prints) == len({frozenset(a) for a in prints.values()})


def test_search_finds_every_similar_set(spark):
    rows = odd_texts(3) + [(1000 + i, t) for i, t in stored_texts()]
    table = with_spots(documents(spark, rows))
    found = {(tuple(r.spots), tuple(r.similar_spots)): r.likeness for r in find_similar(table.where("doc_id % 5 = 0"), table, 0.6).collect()}
    sets = {tuple(r.spots): (r.query or False) for r in table.groupBy("spots").agg(F.max(F.expr("doc_id % 5 = 0")).alias("query")).collect() if r.spots}
    expected = {}
    for a, asked in sets.items():
        for b in sets if asked else ():
            alike = len(set(a) & set(b)) / len(set(a) | set(b))
            if alike >= 0.6:
                expected[a, b] = alike
    assert found == expected
    assert any(a != b for a, b in expected)


def test_tables_without_rows(spark):
    table = with_spots(documents(spark, []))
    assert table.count() == 0 and find_similar(table, table).count() == 0
