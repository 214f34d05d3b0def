"""Small invented documents with the odd cases that real tables hold."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

#: row_key, length and digest clash with names that operators use inside.
SCHEMA = "doc_id long, text string, row_key string, length int, digest string, at_edge string"


def odd_texts(seed: int = 7) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "ß", "don't", "a.b", "x y", "日本"]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "\t", ". "]) for _ in range(n))

    base = [prose(n) for n in (400, 250, 90, 40, 13, 12, 5, 4, 1)]
    passage, line = prose(70), "  All of this line Recurs in many documents \t"
    texts: list[str | None] = [*base, base[0], base[0], base[4], base[7], None, "", "", " \n\t ", "\n\n", "a" * 5000, "ab " * 3000, "<|endoftext|> x"]
    for i in range(12):
        words = base[1].split(" ")
        for _ in range(i):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
        texts.append(" ".join(words))
        texts.append(prose(30) + "\n" + (line if i % 2 else line.strip().lower()) + "\n" + passage + prose(rng.randrange(60)))
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, rows[3], rows[3], (rows[5][0], "another text with an id that is taken"), (None, base[2]), (None, base[2]), (-5, base[1])]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, "k", 1, "d", "e") for i, t in rows], SCHEMA)


def stored_texts(name: str = "sf0.001") -> list[tuple[int | None, str | None]]:
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"), columns=["doc_id", "text"])
    return list(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True))


def same_rows(found: DataFrame, expected: list[tuple]) -> None:
    rows = sorted(map(tuple, found.collect()), key=repr)
    expected = sorted(expected, key=repr)
    differ = [pair for pair in zip(rows, expected, strict=False) if pair[0] != pair[1]]
    assert not differ, differ[:3]
    assert len(rows) == len(expected)


def regular_words() -> tuple[str, str]:
    """Two words of 1,024 letters (abba baab ...) that no polynomial modulo a power of two tells apart."""
    letters = [i.bit_count() % 2 for i in range(1024)]
    return "".join("ab"[x] for x in letters), "".join("ba"[x] for x in letters)
