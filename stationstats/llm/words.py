"""Word positions and rolling hashes of text columns, for a block of documents at once.

A word is a longest run of characters other than ASCII white space.  White space is
the same bytes in UTF-8, so words are found in the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text worked on at a time; rolling hashes need some 50 bytes for each byte of it.
BLOCK_BYTES = 1 << 19

IS_WORD = np.ones(256, bool)
IS_WORD[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False

WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


_held: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64.  One table a base is kept, and none
    that only a text longer than a block needs."""
    held = _held.get(base)
    if held is None or len(held) < n:
        held = np.ones(n, np.uint64)
        filled = 1
        while filled < n:
            more = min(filled, n - filled)
            np.multiply(held[:more], np.uint64(pow(base, filled, 1 << 64)), out=held[filled:filled + more])
            filled += more
        if n <= BLOCK_BYTES + 1:
            _held[base] = held
    return held[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Rolling:
    """Polynomial hashes, modulo 2**64, of any ranges of one sequence of integers."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def distinct_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct contents of byte ranges, which are in order and do not overlap, and
    which of them each range has."""
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    ranges = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = ranges.dictionary_encode()
    raw, bounds = text_bytes(coded.dictionary)
    raw, bounds = raw.tobytes(), bounds.tolist()
    return [raw[a:b] for a, b in zip(bounds, bounds[1:])], coded.indices.to_numpy(zero_copy_only=False)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and where each value begins and ends."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends - ends[0]


class Words:
    """The words of some documents: byte ranges ``starts`` to ``ends``, and ``first``,
    the index of each document's first word (one entry more than documents).  ``is_word``
    tells the bytes of words, and ``folded`` what each byte counts as."""

    def __init__(self, texts: pa.Array, is_word: np.ndarray = IS_WORD, folded: np.ndarray | None = None):
        self.texts = texts
        self.data, self.offsets = text_bytes(texts)
        word = is_word[self.data]
        self.data = self.data if folded is None else folded[self.data]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(word))]
        opens[cuts], closes[cuts - 1] = word[cuts], word[cuts - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        contents, which = distinct_ranges(self.data, self.starts, self.ends)
        return np.array([xxhash.xxh3_64_intdigest(word) for word in contents], np.uint64)[which]

    def windows(self, size: int, places: np.ndarray | None = None, lanes: int = 1,
                hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Word indexes at which ``size`` words of one document follow, out of ``places``
        (all), and a row of ``lanes`` 64-bit hashes for each such window."""
        last = np.repeat(self.first[1:], self.counts)
        places = np.arange(len(self.starts)) if places is None else places
        places = places[places + size <= last[places]]
        hashes = self.hashes() if hashes is None else hashes
        return places, np.stack([Rolling(hashes, base).ranges(places, places + size) for base in WORD_BASES[:lanes]], axis=1)


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive documents of a text column, at most ``limit`` bytes at a time or one
    longer document; null counts as empty."""
    for texts in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        texts = pc.fill_null(texts, "")
        ends, at = text_bytes(texts)[1], 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield texts.slice(at, to - at)
            at = to
    # Python workers live on after a task; what Arrow no longer uses goes back.
    pa.default_memory_pool().release_unused()


def word_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Words]:
    return map(Words, text_blocks(column, limit))
