import os
import random

from fleetlake.llm.edits import TokenTree, apply_edits, with_token_trees
from fleetlake.llm.tokens import encoder
from tests.llm.samples import odd_texts, stored_texts


def test_counts_follow_random_edits():
    rng = random.Random(1)
    encode = encoder(os.environ["TOKENIZER_DIR"]).encode
    inserts = ["", " ", "x", "  \n ", "don't", " two words ", "é日本", "<|endoftext|>", "a " * 400, "b" * 700]
    for text in [t or "" for _, t in odd_texts()] + [t for _, t in stored_texts()[:40]]:
        tree = TokenTree.of(text, encode)
        assert tree.tokens == len(encode(text))
        for _ in range(12):
            start, removed = rng.randrange(len(text) + 3), rng.choice([0, 1, 5, 300, 2000])
            expected = text[:start] + (inserted := rng.choice(inserts)) + text[start + removed :]
            text, encoded = tree.edit(text, start, removed, inserted, encode)
            assert text == expected
            assert tree.tokens == len(encode(text))
            tree = TokenTree.load(tree.dump())


def test_a_small_edit_encodes_little():
    encode = encoder(os.environ["TOKENIZER_DIR"]).encode
    text = "some words " * 20_000
    _, encoded = TokenTree.of(text, encode).edit(text, 100_000, 4, "more", encode)
    assert encoded < 1200


def test_tables_with_odd_rows(spark):
    rows = [(1, "one two", [(4, 3, "three")], "x"), (1, "one two", None, "x"), (None, None, [(5, None, "new"), (None, 1, None)], "x"), (2, "", [], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>, n_tokens string")
    found = apply_edits(with_token_trees(table))
    encode = encoder(os.environ["TOKENIZER_DIR"]).encode
    result = found.collect()
    assert [r.text for r in result] == ["one three", "one two", "ew", ""]
    assert [r.n_tokens for r in result] == [len(encode(r.text)) for r in result]
    assert apply_edits(with_token_trees(table.limit(0))).count() == 0
