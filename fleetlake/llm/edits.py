"""Token counts that follow edits of a document without encoding it again.

A document's text is cut where the tokenizer always splits (between a word
and the single space before the next), so token counts of the parts add up.
The parts are the leaves of a segment tree whose nodes hold the characters and
tokens below them. An edit encodes the parts that it touches, and one more
where it destroys a boundary, and updates the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tokens import encoder, tokenizer_folder

PART_CHARS = 256
#: A space between two characters that aren't white space: tokens never reach across its start.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


class TokenTree:
    """Characters and tokens of a text's parts, and their sums, as a complete binary tree."""

    def __init__(self, sums: np.ndarray):
        #: Row 0 counts characters and row 1 tokens; node i has the children 2i and 2i + 1.
        self.sums = sums

    @classmethod
    def of(cls, text: str, encode) -> TokenTree:
        cuts = [0]
        while (cut := BOUNDARY.search(text, cuts[-1] + PART_CHARS)) is not None:
            cuts.append(cut.start())
        parts = [(b - a, len(encode(text[a:b]))) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        width = 1 << (len(parts) - 1).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + len(parts)] = np.array(parts, np.int32).T
        while width > 1:
            width //= 2
            sums[:, width : 2 * width] = sums[:, 2 * width : 4 * width : 2] + sums[:, 2 * width + 1 : 4 * width : 2]
        return cls(sums)

    @classmethod
    def load(cls, stored: bytes) -> TokenTree:
        return cls(np.frombuffer(stored, np.int32).reshape(2, -1).copy())

    def dump(self) -> bytes:
        return self.sums.tobytes()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with any, and where it begins."""
        node, begin = 1, 0
        width = self.sums.shape[1] // 2
        while node < width:
            node *= 2
            left = int(self.sums[0, node])
            if position >= begin + left and self.sums[0, node + 1]:
                node, begin = node + 1, begin + left
        return node, begin

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        change = np.array([characters, tokens], np.int32) - self.sums[:, leaf]
        while leaf:
            self.sums[:, leaf] += change
            leaf //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, encode) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, begin = self.find(max(start - 1, 0))
        last, last_begin = self.find(end)
        after = last_begin + int(self.sums[0, last])
        edited = text[:start] + inserted + text[end:]
        moved = len(edited) - len(text)
        while begin and not BOUNDARY.match(edited, begin):
            first, begin = self.find(begin - 1)
        while after < len(text) and not BOUNDARY.match(edited, after + moved):
            last, last_begin = self.find(after)
            after = last_begin + int(self.sums[0, last])
        part = edited[begin : after + moved]
        for leaf in range(first + 1, last + 1):
            if self.sums[0, leaf]:
                self.put(leaf, 0, 0)
        self.put(first, len(part), len(encode(part)))
        return edited, len(part)


def with_token_trees(documents: DataFrame, text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` to every row; a null text counts as empty.

    Columns of these names that ``documents`` already has are replaced.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def count(text: str) -> tuple[int, bytes]:
        tree = TokenTree.of(text, encoder(folder).encode)
        return tree.tokens, tree.dump()

    counted = F.udf(count, "struct<n:long,tree:binary>", useArrow=True)(F.coalesce(F.col(text_column), F.lit("")))
    return documents.withColumn("token_tree", counted).withColumn("n_tokens", F.col("token_tree.n")).withColumn("token_tree", F.col("token_tree.tree"))


def apply_edits(documents: DataFrame, edits_column: str = "edits", text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Edit texts and bring ``n_tokens`` and ``token_tree`` up to date.

    ``edits_column`` lists (start, removed, inserted) for each row; every edit
    counts characters of the text that the ones before it left. Places beyond
    a text's ends mean its ends, and nulls mean 0 or nothing. Rows without
    edits stay as they are. Adds ``n_encoded``, the characters that had to be
    encoded, and drops the edits.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def edit(text: str, stored: bytes, edits: list) -> tuple[str, int, bytes, int]:
        tree, encoded = TokenTree.load(stored), 0
        for e in edits or ():  # Spark also calls this where the result is not used
            text, size = tree.edit(text, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", encoder(folder).encode)
            encoded += size
        return text, tree.tokens, tree.dump(), encoded

    text = F.coalesce(F.col(text_column), F.lit(""))
    edited = F.udf(edit, "struct<text:string,n:long,tree:binary,encoded:long>", useArrow=True)(text, "token_tree", F.col(edits_column).cast(EDITS))
    result = documents.withColumn("n_encoded", F.when(F.size(edits_column) > 0, edited))
    changed = F.col("n_encoded").isNotNull()
    return (
        result.withColumn(text_column, F.when(changed, F.col("n_encoded.text")).otherwise(F.col(text_column)))
        .withColumn("n_tokens", F.when(changed, F.col("n_encoded.n")).otherwise(F.col("n_tokens")))
        .withColumn("token_tree", F.when(changed, F.col("n_encoded.tree")).otherwise(F.col("token_tree")))
        .withColumn("n_encoded", F.coalesce("n_encoded.encoded", F.lit(0)))
        .drop(edits_column)
    )
