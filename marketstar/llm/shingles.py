"""Sets of hashed word shingles, computed for many texts at once with numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
document's set holds the 64-bit hashes of its distinct shingles; a text with
fewer words than a shingle gives one hash of all its words, an empty text none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BLOCK_BYTES = 2_000_000


def _random_words(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * _U(2) + _U(1)


_BYTE_CODES = _random_words(256, 1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_PLACE_CODES = _random_words(64, 2)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return values ^ (values >> _U(32))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(count, b, np.uint64)) for b in (_BASE, inverse))


def blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts in runs of bounded size, so that working arrays stay small; NULL is empty."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if block and size + len(data) > _BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def shingle_sets(texts: Iterable[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes."""
    for block in blocks(texts):
        data = np.frombuffer(b"\n" + b"\n".join(block) + b"\n", np.uint8)
        space = _SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        ups, downs = powers(len(data))
        sums = np.concatenate(([_U(0)], np.cumsum(_BYTE_CODES[data] * ups)))
        word = mix((sums[ends] - sums[starts]) * downs[starts])
        places = [word * _PLACE_CODES[k] for k in range(words)]
        count = max(len(word) - words + 1, 0)
        shingle = mix(sum((p[k : k + count] for k, p in enumerate(places)), np.zeros(count, np.uint64)))
        borders = np.cumsum([0, *(len(d) + 1 for d in block)])
        first = np.searchsorted(starts, borders)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            if high - low >= words:
                own = np.sort(shingle[low : high - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif high > low:
                yield mix(np.array([sum(int(places[k][low + k]) for k in range(high - low)) % 2**64], np.uint64))
            else:
                yield np.empty(0, np.uint64)
