"""Words of texts as 64-bit hashes, for tasks that work in NumPy.

A word is what stands between ASCII white space, in lower case and without
ASCII punctuation; what holds neither a letter nor a digit is no word. Words
are never made into Python strings: all hashes of a batch of texts come from
one running sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Bytes hashed at a time.
PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

#: What each byte counts as: 0 for punctuation, 1 for white space, else its value in lower case.
_BYTE = np.arange(256, dtype=np.uint8)
_BYTE[65:91] += 32
for _first, _end in ((0, 48), (58, 65), (91, 97), (123, 128)):
    _BYTE[_first:_end] = 0
_BYTE[[9, 10, 11, 12, 13, 32]] = 1

_powers = np.zeros((2, 0), np.uint64)


def _power(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, kept for the worker's next texts."""
    global _powers
    if _powers.shape[1] < size:
        both = np.full((2, size), _STEP)
        both[1] = np.uint64(pow(_BASE, -1, 1 << 64))
        both[:, 0] = 1
        _powers = np.cumprod(both, axis=1, dtype=np.uint64)
    return _powers[:, :size]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all output bits."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def _hashed(data: np.ndarray, prefixes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in ``data``, and its hash with those of its prefixes (0 for a shorter word)."""
    kind = _BYTE[data]
    kept = np.flatnonzero(kind)
    kind = kind[kept]
    inside = np.concatenate([[False], kind > 1, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    power, inverse = _power(len(kind) + 1)
    sums = np.zeros(len(kind) + 1, np.uint64)
    np.cumsum(kind.astype(np.uint64) * power[:-1], out=sums[1:])
    columns = []
    for size in (0, *prefixes):
        ends = np.minimum(starts + size, stops) if size else stops
        value = mixed((sums[ends] - sums[starts]) * inverse[starts] + np.uint64(size))
        columns.append(np.where(stops - starts > size, value, np.uint64(0)) if size else value)
    return kept[starts], np.stack(columns)


def hashed_words(texts: Sequence[str | None], prefixes: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of ``texts`` in a row, and for each text where its words end.

    With ``prefixes`` (in bytes), one more row of hashes for each. A null text has no words.
    """
    raw = [(text if text.isascii() else text.lower()).encode("utf-8", "replace") if text else b"" for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    limits = np.cumsum([len(text) + 1 for text in raw])
    places, hashes, start = [], [], 0
    while start < len(data):
        end = start + PIECE
        while end < len(data):  # a piece ends after white space
            space = np.flatnonzero(_BYTE[data[end - PIECE // 2:end]] == 1)
            if len(space):
                end = end - PIECE // 2 + int(space[-1]) + 1
                break
            end += PIECE // 2
        at, found = _hashed(data[start:end], prefixes)
        places.append(at + start)
        hashes.append(found)
        start = end
    ends = np.searchsorted(np.concatenate(places), limits) if places else np.zeros(0, np.int64)
    found = np.concatenate(hashes, axis=1)
    return (found if prefixes else found[0]), ends


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    return hashed_words([text])[0]


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    total = hashes[:last].copy()
    for k in range(1, size):
        total = total * _STEP + hashes[k:k + last]
    return mixed(total)
