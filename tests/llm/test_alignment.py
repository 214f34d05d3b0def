import bisect
import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlake.llm.alignment import align_tokens, alignment_report
from tests.llm.samples import documents, odd_texts, same_rows, stored_texts


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    at, found = 0, []
    for piece in pieces:
        found.append((at, at + len(piece)))
        at += len(piece)
    return found


def test_report_equals_comparing_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()
    rows = odd_texts() + stored_texts()[:50] + [(900, "ﬁne   x　y <s> </s> <0x41> <unk>"), (901, "▁a"), (902, " two  blanks "), (903, "\U0001f600\x00")]
    found, counts = [], Counter()
    for doc_id, text in rows:
        a_ids = plain.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b_ids = pieces.encode(text) if text else []
        a = [bytes(letters[c] for c in plain.id_to_token(i)) for i in a_ids]
        b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
            a_ids, b_ids, a, b = [], [], [], []
        ends = defaultdict(list)
        for i, (_, end) in zip(b_ids, spans(b)):
            ends[end].append(i)
        links = [(i, j) for i, (_, end) in zip(a_ids, spans(a)) for j in ends[end]]
        cuts = sorted({end for _, end in spans(a)} & {end for _, end in spans(b)})
        parts = [([], []) for _ in cuts]
        for side, (ids, texts) in enumerate(((a_ids, a), (b_ids, b))):
            for i, (_, end) in zip(ids, spans(texts)):
                parts[bisect.bisect_left(cuts, end)][side].append(str(i))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in parts]
        counts.update(links)
        found.append((doc_id, len(a_ids), len(b_ids), groups, links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = [
        (doc_id, n_a, n_b, len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in found
    ]
    assert 0 < sum(not n_a for _, n_a, *_ in expected) < len(expected) / 2
    same_rows(alignment_report(documents(spark, rows)), expected)


def test_cuts_slice_both_lists(spark):
    row = align_tokens(documents(spark, [(1, "tokenizers disagree, sometimes")])).collect()[0]
    assert row.a_cuts[-1] == len(row.a_ids) and row.b_cuts[-1] == len(row.b_ids)
    assert len(row.a_cuts) == len(row.b_cuts) > 3
    assert alignment_report(documents(spark, [])).count() == 0
