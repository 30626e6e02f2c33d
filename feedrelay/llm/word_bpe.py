"""Token ids of whole texts for a lower-casing word BPE vocabulary.

The vocabulary's tokenizer drops white space, so no token crosses a blank or a
line feed and a text's ids are the ids of its blank-separated chunks in order.
Natural text repeats most chunks: they are looked up, and only new ones go
through the vocabulary's merges. These run with a NUL as the mark of a word's end;
the few chunks that hold a NUL themselves go through the tokenizer as it is.
"""

from __future__ import annotations

import json
import unicodedata
from array import array

import regex
import tiktoken
from tokenizers import Tokenizer

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END, END_MARK = "</w>", "\0"
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 64


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_ranks(vocabulary: str) -> dict[bytes, int]:
    """Each ordinary token of a tokenizer's JSON text as bytes, with its id.

    Ids follow the order of merging: single bytes, bytes that end a word, merges.
    """
    parsed, symbols = json.loads(vocabulary), byte_symbols()
    special = {token["content"] for token in parsed["added_tokens"]}
    return {
        bytes(map(symbols.__getitem__, token.removesuffix(WORD_END))) + END_MARK.encode() * token.endswith(WORD_END): rank
        for token, rank in parsed["model"]["vocab"].items()
        if token not in special
    }


class WordEncoder(dict):
    """Maps a chunk without blanks to its ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the tokenizer's JSON text."""
        super().__init__()
        ranks = merge_ranks(vocabulary)
        merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._merge = merges.encode_ordinary
        self._whole = Tokenizer.from_str(vocabulary)
        self._whole.encode_special_tokens = True  # their strings are ordinary text

    def __missing__(self, chunk: str) -> bytes:
        if END_MARK in chunk:
            ids = self._whole.encode(chunk, add_special_tokens=False).ids
        else:
            plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
            ids = self._merge("".join([piece + END_MARK for piece in PIECE.findall(plain.lower())]))
        packed = array("I", ids).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, 4 bytes each; none for null."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
