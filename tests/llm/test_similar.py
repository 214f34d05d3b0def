import random
import re

import numpy as np
import pytest

from fleetlake.llm.components import connected_components
from fleetlake.llm.rows import keyed_texts
from fleetlake.llm.similar import bit_sketch, hamming, marked_texts, near_duplicate_groups, sketch_slices
from tests.llm.samples import documents, odd_texts, regular_words, same_rows, stored_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for shingle in own for j in holders[shingle] if j < i}:
            if 100 * len(own & sets[j]) >= 75 * len(own | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(doc_id, len(own), least.get(find(i))) for i, ((doc_id, _), own) in enumerate(zip(rows, sets, strict=True))]


def near_copies(count: int) -> list[tuple[int, str]]:
    """Made-up chains of copies, each edited a little more, and texts that share one passage."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for size in (6, 9, 20, 60, 300):
        words = [f"{size}w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(count):
            texts.append(" ".join(words))
            if rng.random() < 0.9:
                words = list(words)
                words[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
    texts += [" ".join([*(f"u{rng.randrange(10**6)}" for _ in range(30)), *passage]) for _ in range(count)]
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("rows", [odd_texts(), [], stored_texts(), near_copies(60)], ids=["odd", "empty", "stored", "near"])
def test_groups_match_all_pairs(spark, rows):
    same_rows(near_duplicate_groups(documents(spark, rows)).drop("row_key"), brute_force(rows))


def test_regular_long_words_are_told_apart(spark):
    rows = [(i, f"a b {word} c d") for i, word in enumerate(regular_words())]
    same_rows(near_duplicate_groups(documents(spark, rows)).drop("row_key"), [(0, 1, 0), (1, 1, 1)])


def test_similar_sets_always_share_a_slice():
    rng = np.random.default_rng(11)
    none = np.zeros(0, np.uint64)
    for _ in range(3000):
        size = int(rng.integers(1, 90))
        universe = np.unique(rng.integers(0, 2**63, 2 * size + 2, dtype=np.uint64) * np.uint64(2))
        rng.shuffle(universe)
        a = universe[:size]
        gone = int(rng.integers(0, size // 4 + 1))
        b = np.concatenate([a[gone:], universe[size : size + int(rng.integers(0, size // 3 + 1))]])
        shared = len(np.intersect1d(a, b))
        if shared < 0.75 * (len(a) + len(b) - shared):
            continue
        a, b = np.sort(a), np.sort(b)
        common = np.sort(universe[: size // 2])
        for frequent in (none, common):
            (keys, spare), (other_keys, other_spare) = sketch_slices(a, 0.75, frequent), sketch_slices(b, 0.75, frequent)
            _, i, j = np.intersect1d(keys, other_keys, return_indices=True)
            assert (spare[i] + other_spare[j] >= 0).any()
        assert hamming(bit_sketch(a), bit_sketch(b)) <= len(a) + len(b) - 2 * shared


def test_wanted_texts_are_picked_without_a_shuffle_of_texts(spark):
    texts = keyed_texts(documents(spark, [(i, f"text {i}") for i in range(3000)]), "doc_id", "text")
    found = marked_texts(texts, texts.where("doc_id % 10 = 0").select("row_key"))
    rows = [r.text for r in found.collect()]
    assert {f"text {i}" for i in range(0, 3000, 10)} <= set(rows) and len(rows) < 310
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "text" in line]
    assert "SortMergeJoin" not in plan


def test_components_of_chains_stars_and_loops(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (1, 2), (2, 3), (3, 1), (1, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 1: 1, 2: 1, 3: 1}
