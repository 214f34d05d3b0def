"""Token ids and the bytes they stand for, as the tokenizer files of a folder define them.

The folder holds a byte-level BPE vocabulary in two forms: ``byte_bpe_50k.json`` for the
tokenizers library and ``byte_bpe_50k.tiktoken`` for tiktoken. Both give the
same ids; tiktoken is about five times faster and is tried first, and the
other handles the rare texts that are too long for it. ``piece_bpe_32k.model``
is a vocabulary of pieces for the sentencepiece library.
"""

from __future__ import annotations

import base64
import functools
import os

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging; words keep the space before them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Encoder:
    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        self._path = os.path.join(folder, name)
        with open(f"{self._path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        #: The bytes of each token id.
        self.pieces = sorted(ranks, key=ranks.__getitem__)
        self._fast = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    @functools.cached_property
    def _plain(self) -> Tokenizer:
        return Tokenizer.from_file(f"{self._path}.json")

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without added start or end tokens."""
        try:
            return self._fast.encode(text, allowed_special="all") if END_OF_TEXT in text else self._fast.encode_ordinary(text)
        except ValueError:  # its pattern matcher gives up on extremely long stretches
            return self._plain.encode(text, add_special_tokens=False).ids

    @functools.cached_property
    def _literal(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(f"{self._path}.json")
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_literally(self, text: str) -> list[int]:
        """Token ids of a text in which the names of special tokens are text like any other."""
        try:
            return self._fast.encode_ordinary(text)
        except ValueError:
            return self._literal.encode(text, add_special_tokens=False).ids


class PieceEncoder:
    """Ids of pieces that cover a text and a space before it."""

    def __init__(self, folder: str, name: str = "piece_bpe_32k"):
        self._model = SentencePieceProcessor(model_file=os.path.join(folder, f"{name}.model"))
        #: The bytes of each piece's id.
        self.pieces = [self._bytes(i) for i in range(self._model.vocab_size())]

    def _bytes(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        return bytes.fromhex(piece[3:5]) if self._model.is_byte(piece_id) else piece.replace("\u2581", " ").encode()

    def encode_literally(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@functools.cache
def piece_encoder(folder: str) -> PieceEncoder:
    """The folder's pieces, loaded once in each Python process."""
    return PieceEncoder(folder)


@functools.cache
def encoder(folder: str) -> Encoder:
    """The folder's encoder, loaded once in each Python process."""
    return Encoder(folder)


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
