import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.packing import best_plan, cut_points, n_sequences, pack_documents, plan_packing
from tests.llm.samples import documents, odd_texts, stored_texts


@pytest.mark.parametrize("rows", [odd_texts(), [], stored_texts()], ids=["odd", "empty", "stored"])
def test_every_piece_has_its_own_place(spark, rows):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, tokens = [], 0
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        tokens += len(ids)
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids), 1024), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    found = pack_documents(documents(spark, rows), keep_ids=True).collect()
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(expected, key=repr)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1 + 1.05 * tokens / 1024


def test_cut_points():
    assert cut_points(5, 10) == [0, 5]
    assert cut_points(10, 10) == [0, 10]
    assert cut_points(25, 10) == [0, 5, 15, 25]


@pytest.mark.parametrize("low, high, count", [(1, 1025, 5000), (300, 360, 999), (513, 700, 100), (7, 8, 1000), (1, 2, 1), (1024, 1025, 9)])
def test_plan_places_everything_close_to_the_bound(low, high, count):
    lengths = np.random.default_rng(3).integers(low, high, count)
    filled: dict[int, int] = defaultdict(int)
    for length, _, n, first, offset in sorted(plan_packing(np.bincount(lengths, minlength=1025), 1024), key=lambda e: e[4]):
        for sequence in range(first, first + n):
            assert filled[sequence] == offset
            filled[sequence] += length
    assert sum(filled.values()) == lengths.sum() and max(filled.values()) <= 1024
    per_sequence = 1024 // low if high - low <= 60 or low > 512 else None
    bound = -(-count // per_sequence) if per_sequence else -(-int(lengths.sum()) // 1024)
    assert len(filled) <= 1.02 * bound + 1


def best_fit_decreasing(lengths, size):
    """Sequences that plain best-fit decreasing takes."""
    free = np.zeros(0, int)
    for n in sorted(lengths.tolist(), reverse=True):
        fits = np.flatnonzero(free >= n)
        if len(fits):
            free[fits[free[fits].argmin()]] -= n
        else:
            free = np.append(free, size - n)
    return len(free)


@pytest.mark.parametrize("low, high", [(1, 1025), (200, 700), (250, 400), (1, 60), (340, 345)])
def test_no_more_sequences_than_best_fit_decreasing(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 3000)
    assert n_sequences(best_plan(np.bincount(lengths, minlength=1025), 1024)) <= best_fit_decreasing(lengths, 1024)
