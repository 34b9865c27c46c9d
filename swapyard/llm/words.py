"""The words of many texts at once, as arrays over one buffer of text bytes."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from swapyard.llm.arrow_tasks import text_bytes
from swapyard.llm.text_hashes import mix

WHITE_SPACE = b"\t\n\x0b\x0c\r "
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class Words:
    """Words of a column of texts: ``data`` holds the texts, each followed by a line break.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``first[t]`` up to
    ``first[t + 1]`` and the bytes from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(column: pa.Array, between: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Cut texts into runs of bytes that are not in ``between``; null counts as empty.

    ``lower`` puts A-Z in lower case. ``between`` must hold the line break, which ends texts.
    """
    texts = text_bytes(column)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if lower:
        data = _UPPER[data]
    gap = np.zeros(256, bool)
    gap[list(between)] = True
    outside = np.concatenate([[True], gap[data]])
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def number_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal words only, and the different words by number."""
    sizes = words.ends - words.starts
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    letters = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    ).dictionary_encode()
    return spelled.indices.to_numpy(), spelled.dictionary


def hash_spellings(spellings: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each byte string, the same in every task."""
    return np.frombuffer(b"".join([hashlib.blake2b(w, digest_size=8).digest() for w in spellings]), np.uint64)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    numbers, different = number_words(words)
    return hash_spellings(different.to_pylist())[numbers]


def hash_windows(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` codes, by their start."""
    found = np.full(max(len(codes) - length + 1, 0), length, np.uint64)
    for i in range(length if len(found) else 0):
        found = mix(found * np.uint64(0x2545F4914F6CDD1D) + codes[i : i + len(found)])
    return found
