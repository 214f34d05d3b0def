"""Removal of passages that an earlier document already has.

Passages that recur are confirmed by fingerprints first. Where contexts
differ, the recurring phrases are compiled into Aho-Corasick automata, one for
each shard of phrases, and the candidate passages of all documents stream
through them, which locates every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import Words, covered
from fleetlake.llm.rows import keyed_texts
from fleetlake.llm.stretches import distinct_contents, recurring_stretches, removed_ranges, shared_windows

SHARD_PHRASES = 50_000
_VERDICTS = pa.schema(
    [("core", pa.int64()), ("content", pa.int64()), ("shared", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))]
)


def word_units(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(data, begins)
    return words.hashes, words.firsts


def phrase_reader(text: str):
    """Reads phrases of a text by word: (first word, number of words)."""
    words = text.encode().split()  # at ASCII white space only
    return lambda first, count: b" ".join(words[first : first + count])


def locate_phrases(passages: list[tuple[bytes, int]], width: int) -> list[list[tuple[int, int]]]:
    """For each passage (its text, the least document that has it) the windows that a smaller document has too."""
    owners: dict[str, int] = {}
    repeated: set[str] = set()
    texts = []
    for body, least_doc in passages:
        words = body.decode().split(" ")
        texts.append(words)
        for i in range(len(words) - width + 1):
            phrase = " ".join(words[i : i + width])
            if phrase in owners:
                repeated.add(phrase)
            owners[phrase] = min(least_doc, owners.get(phrase, least_doc))
    automaton = ahocorasick.Automaton()
    for phrase in repeated:
        automaton.add_word(f" {phrase} ", (owners[phrase], len(phrase) + 2))
    if not repeated:
        return [[] for _ in passages]
    automaton.make_automaton()
    out = []
    for words, (_, least_doc) in zip(texts, passages, strict=True):
        begins = {}
        at = 0
        for i, word in enumerate(words):
            begins[at] = i
            at += len(word) + 1
        found = automaton.iter(f" {' '.join(words)} ")
        out.append([(i, i + 1) for end, (owner, size) in found if owner < least_doc for i in [begins[end - size + 1]]])
    return out


def _compare(width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes, int]] = []

        def verdicts() -> pa.RecordBatch:
            located = locate_phrases([(body, least) for *_, body, least in held], width)
            rows = [(core, content, [{"first": a, "last": b} for a, b in ranges]) for (core, content, *_), ranges in zip(held, located, strict=True) if ranges]
            held.clear()
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            return pa.record_batch([pa.array(c, kind.type) for c, kind in zip(columns, _VERDICTS, strict=True)], schema=_VERDICTS)

        for batch in batches:
            for core, content, least, body in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True):
                if held and held[-1][:2] == (core, content):
                    continue  # the same stretch of a repeated row
                if len(held) >= SHARD_PHRASES and held[-1][0] != core:
                    yield verdicts()
                held.append((core, content, body, least))
        if held:
            yield verdicts()

    return compare


def _kept_words(text: str, removed: list | None) -> tuple[int, int, str]:
    words = text.encode().split()
    if removed:
        gone = covered(len(words), np.array([r["first"] for r in removed]), np.array([r["last"] for r in removed]))
        kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
    else:
        kept = words
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def drop_repeated_phrases(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 13, most_contents: int = 500) -> DataFrame:
    """Remove each word inside ``width`` consecutive words that a document with a smaller id also has.

    Words are separated by ASCII white space and compared unchanged. Returns
    one row for each row of ``documents``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the remaining words joined by one space.
    Windows are judged on the input, so a passage stays in the smallest
    document that has it. A null id counts as smaller than any other; rows
    with one id keep what they share. A null or empty text has no words.
    """
    texts = keyed_texts(documents, id_column, text_column)
    recurring = recurring_stretches(texts, word_units, width, gram=5, cell=width - 4)
    contents = distinct_contents(recurring)
    decided = shared_windows(contents, texts, phrase_reader, width, _compare(width), True, most_contents)
    whole = F.col("least_doc") < F.coalesce("doc_id", F.lit(-(1 << 63)))
    removed = removed_ranges(recurring, decided, whole, width)
    keep = F.udf(_kept_words, "struct<n_words:long,n_removed:long,text:string>", useArrow=True)
    return texts.join(removed, "row_key", "left").select("doc_id", keep("text", "removed").alias("kept")).select("doc_id", "kept.*")
