"""Hashes of many substrings at once, from running sums over a buffer of text bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 1 << 20)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class SpanHasher:
    """64-bit hashes of byte spans of one buffer; equal spans have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        _POWERS.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS.up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * _POWERS.down[:n]) if n > 0 else self.sums[:0]


def hashed_words(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the words of each text: runs of anything but space and tab to return."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = SpanHasher(data).spans(starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, text_ends)[:-1])
