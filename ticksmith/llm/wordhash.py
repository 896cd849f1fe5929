"""64-bit hashes of the words of many texts at once, in numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Equal words always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes of text that are worked on together; a longer text is worked on alone.
CHUNK_BYTES = 1 << 21

_rng = np.random.default_rng(20_240_611)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, 4096, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_BYTE[_IS_BLANK] = 0


def mixed(h: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash stirred, so that any of them can serve as a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[str | None], lower: bool = False) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of texts in UTF-8, each of about CHUNK_BYTES or a single longer text."""
    start, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) > CHUNK_BYTES:
            yield slice(start, i), held
            start, size, held = i, 0, []
        held.append(data.translate(UPPER_TO_LOWER) if lower else data)
        size += len(data) + 1
    if held:
        yield slice(start, len(texts)), held


def words(data: list[bytes], is_blank: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start of each word, end of each word, first word of each text and the total)."""
    flat = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    inner = ~is_blank[flat]
    edge = np.flatnonzero(np.diff(inner, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    text_starts = np.cumsum([0, *(len(d) + 1 for d in data)])
    return flat, starts, ends, np.searchsorted(starts, text_starts)


def hash_words(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, whatever words stand beside it.

    Places repeat after 4096; from there on the round is mixed in.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    value = _BYTE[flat[place + np.repeat(starts, lengths)]] * _PLACE[place & 4095]
    if lengths.max() > 4096:
        late = np.flatnonzero(place >= 4096)
        value[late] = mixed(value[late] + (place[late] >> 12).astype(np.uint64))
    return mixed(np.add.reduceat(value, first) + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` hashes, one for each place where a run can start."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + n]
    return mixed(total)
