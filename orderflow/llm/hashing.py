"""Words of many texts as 64-bit hashes, computed on whole byte buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3], dtype=np.uint64)

#: Byte values after lower-casing A-Z, and token classes: 0 separates, tokens are runs of one class.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[32, 9, 10, 11, 12, 13]] = 0
WORD_OR_MARK = np.full(256, 2, dtype=np.uint8)
WORD_OR_MARK[48:58] = WORD_OR_MARK[65:91] = WORD_OR_MARK[97:123] = WORD_OR_MARK[128:] = 1
WORD_OR_MARK[:33] = WORD_OR_MARK[127] = 0
ALPHANUMERIC = np.where(WORD_OR_MARK == 1, 1, 0).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def groups(texts: list[str | None], most_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``most_bytes`` at a time, with the first one's index (null: empty)."""
    start, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append(b"" if text is None else text.encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= most_bytes:
            yield start, held
            start, size, held = i + 1, 0, []
    if held:
        yield start, held


def tokens(texts: list[bytes], classes: np.ndarray, lower: bool = True,
           prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash every token of ``texts``: runs of bytes of one non-zero class.

    Returns the hashes in order, ``bounds`` (text ``i`` owns tokens
    ``bounds[i]:bounds[i + 1]``) and, per length in ``prefixes``, the hashes
    of the tokens' first so many bytes (0 where the token is not longer).
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    buf = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    kind = classes[buf]
    new = kind != 0
    new[1:] &= kind[1:] != kind[:-1]
    starts = np.flatnonzero(new)
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    if not len(starts):
        empty = np.zeros(0, dtype=np.uint64)
        return empty, bounds, [empty for _ in prefixes]
    span = np.diff(np.append(starts, len(buf)))
    place = np.arange(starts[0], len(buf)) - np.repeat(starts, span)
    value = (LOWER[buf] if lower else buf)[starts[0]:].astype(np.uint64) + np.uint64(1)
    value[kind[starts[0]:] == 0] = 0
    value *= _powers(int(span.max()))[place]
    at = starts - starts[0]
    hashes = mix(np.add.reduceat(value, at))
    length = np.add.reduceat((value != 0).astype(np.int64), at) if prefixes else None
    cut = []
    for n in prefixes:
        part = np.add.reduceat(np.where(place < n, value, np.uint64(0)), at)
        cut.append(np.where(length > n, mix(part + np.uint64(n)), np.uint64(0)))
    return hashes, bounds, cut


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles of ``words`` space-separated words as sorted hashes.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    h, bounds, _ = tokens(texts, SPACED)
    grams = np.zeros(len(h), dtype=np.uint64)
    for j in range(min(words, len(h))):
        grams[:len(h) - j] += mix(h[j:] * _ORDER[j % len(_ORDER)] + np.uint64(j))
    grams = mix(grams)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            yield np.unique(grams[a:b - words + 1])
        elif b > a:
            own = mix(h[a:b] * _ORDER[:b - a] + np.arange(b - a, dtype=np.uint64)).sum(dtype=np.uint64)
            yield mix(np.array([own + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
