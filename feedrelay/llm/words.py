"""Words and word runs of whole texts, for tasks that compare texts.

A word is a run between white space, in lower case and reduced to its letters
and digits, so case and punctuation make no difference; runs without any are
no words.
"""

from __future__ import annotations

import unicodedata

import numpy as np

_ASCII = {c: (None if not chr(c).isalnum() and not chr(c).isspace() else chr(c).lower()) for c in range(128)}
_BASE = 0xD6E8FEB86659FD93
_SYMBOLS = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once, so that long texts need little memory.
_PART = 1 << 16


def _powers(base: int) -> np.ndarray:
    powers = np.full(_PART + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def plain_words(text: str | None) -> list[str]:
    """The words of ``text`` in order; none for null."""
    if not text:
        return []
    if text.isascii():
        return text.translate(_ASCII).split()
    text = unicodedata.normalize("NFKC", text).lower()
    for character in set(text):
        if not character.isalnum() and not character.isspace():
            text = text.replace(character, "")
    return text.split()


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lowered_words(text: bytes | None) -> list[str]:
    """The runs between white space of a UTF-8 text, A-Z in lower case; each character stands for one byte."""
    return b" ".join(text.translate(_LOWER).split()).decode("latin-1").split(" ") if text and not text.isspace() else []


def run_hashes(words: list[str], length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` words; one for all words if there are fewer.

    The hash of a run is a polynomial of its bytes, found as the difference of
    two sums over the text.
    """
    data = np.frombuffer((" ".join(words) + " ").encode(), dtype=np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    runs = max(len(ends) - length + 1, 1)
    starts, ends = starts[:runs], ends[min(length, len(ends)) - 1 :]
    if len(data) <= _PART:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[data] * _UP[: len(data)], out=sums[1:])
        mixed = (sums[ends] - sums[starts]) * _DOWN[starts]
    else:
        half = max(runs // 2, 1)
        if runs == 1:  # one run longer than a part: its parts' hashes, chained
            mixed = np.zeros(1, dtype=np.uint64)
            for at in range(0, len(data), _PART):
                part = data[at : at + _PART]
                mixed = mixed * np.uint64(_BASE) + (_SYMBOLS[part] * _UP[: len(part)]).sum(dtype=np.uint64)
        else:
            return np.concatenate([run_hashes(words[: half + length - 1], length), run_hashes(words[half:], length)])
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
