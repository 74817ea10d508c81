"""Removing passages that occur more than once in a corpus.

A passage repeats when ``window`` consecutive words of a document also start somewhere
else, in the same document or another.  Hashing every window would send each word's
window over the network, so only *anchors* are compared at first: shorter windows at
word positions whose remainder by 21 is in a difference cover.  For any two positions
some shift below 21 takes both onto the cover, so two equal windows always hold an equal
anchor at the same place within them.  Only windows around a repeated anchor are then
extended to full length and compared.

Hashes travel as packed arrays, not as a row each.  Documents are dealt into chunks of
even size, a chunk sends each hash at most twice, and gets back those that repeat, so a
passage found in a third of all documents costs no task more than a few bytes a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stationstats.llm.frames import packed, unpacked
from stationstats.llm.words import Words, word_blocks

PERIOD = 21
# Every remainder by 21 is a difference of two of these.
COVER = (0, 1, 4, 14, 16)
# Text of one chunk, and so also the work of one bucket of hashes.
CHUNK_BYTES = 6 << 20

SENT = "bucket long, chunk long, hashes binary"
KNOWN = "chunk long, hashes binary"


def order_of(keys: np.ndarray) -> np.ndarray:
    return np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T[::-1])


def at_most_two(keys: np.ndarray) -> np.ndarray:
    """The rows of ``keys`` in order, the third and later copies of a row left out."""
    keys = keys[order_of(keys)]
    third = np.zeros(len(keys), bool)
    third[2:] = (keys[2:] == keys[:-2]).all(axis=1)
    return keys[~third]


def contains(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each row of ``keys`` is among ``known``, rows in order."""
    found = np.zeros(len(keys), bool)
    at = np.searchsorted(known[:, 0], keys[:, 0])
    left = np.flatnonzero(at < len(known))
    while len(left):  # more than once only where first hashes collide
        left = left[known[at[left], 0] == keys[left, 0]]
        found[left] |= (known[at[left]] == keys[left]).all(axis=1)
        left = left[~found[left]]
        at[left] += 1
        left = left[at[left] < len(known)]
    return found


def sent(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """The hashes of a chunk, packed by the bucket that compares them."""
    keys = at_most_two(keys)
    bucket = ((keys[:, 0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    at = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    return pa.table({
        "bucket": pa.array(bucket[at].astype(np.int64)), "chunk": pa.array(np.full(len(at), chunk)),
        "hashes": pa.array([part.tobytes() for part in np.split(keys, at[1:])[:len(at)]], pa.binary())})


def received(table: pa.Table, lanes: int) -> np.ndarray:
    return np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64).reshape(-1, lanes)


def repeated(hashes: DataFrame, lanes: int) -> DataFrame:
    """For each chunk, those of its hashes that were sent more than once."""

    def compare(table: pa.Table) -> pa.Table:
        keys = received(table, lanes)
        sizes = pc.binary_length(table["hashes"]).to_numpy() // (8 * lanes)
        order = order_of(keys)
        same = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
        hit = np.zeros(len(keys), bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        ends = np.cumsum(sizes)
        parts = [keys[start:end][hit[start:end]] for start, end in zip(ends - sizes, ends)]
        some = [i for i, part in enumerate(parts) if len(part)]
        return pa.table({"chunk": table["chunk"].combine_chunks().take(pa.array(some, pa.int64())),
                         "hashes": pa.array([parts[i].tobytes() for i in some], pa.binary())})

    return hashes.groupBy("bucket").applyInArrow(compare, KNOWN)


def anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)
    return words.windows(size, np.flatnonzero(np.isin(place % PERIOD, COVER)))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a range from one of ``starts`` to its end."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def without(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone``, each with the white space after it."""
    changed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (words.counts > 0) > 0 if len(words.counts) else np.zeros(0, bool)
    new = []
    for doc in np.flatnonzero(changed):
        start, end = words.first[doc], words.first[doc + 1]
        edges = start + np.flatnonzero(np.diff(gone[start:end], prepend=True, append=True))
        cuts = np.append(words.starts[start:end], words.offsets[doc + 1])[edges - start]
        new.append(b"".join(words.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode())
    return pc.replace_with_mask(words.texts, pa.array(changed), pa.array(new, words.texts.type))


def remove_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``docs`` without the words of passages that repeat.

    Every word covered by a window of ``window`` words that also starts elsewhere is
    taken out of ``text`` with the white space after it; all copies go, the first
    included, and windows are judged on the input.  Adds ``n_words`` and ``n_removed``.
    Rows stay as they are otherwise, repeated rows too (each is a copy of the other).
    Null and empty texts give an empty text and zero counts; an empty table stays empty.
    Input columns named like the results are replaced.  ``window`` is 21 at least.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    size = window - PERIOD + 1
    rows = packed(docs, text)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(F.col("row").cast("string"), "text"), F.lit(chunks)))
    by_chunk = rows.groupBy("chunk")

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        return sent(key[0].as_py(), np.concatenate([anchors(words, size)[1] for words in word_blocks(table["text"])]), chunks)

    def extend(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        shared, found = at_most_two(received(known, 1)), [np.empty((0, 2), np.uint64)]
        for words in word_blocks(table["text"]) if len(shared) else ():
            places, keys = anchors(words, size)
            places = places[contains(shared, keys)]
            begin = np.repeat(words.first[:-1], words.counts)[places]
            near = covered(len(words.starts), np.maximum(begin, places - PERIOD + 1), places + 1)
            found.append(words.windows(window, np.flatnonzero(near), lanes=2)[1])
        return sent(key[0].as_py(), np.concatenate(found), chunks)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        shared, texts, removed, counts = at_most_two(received(known, 2)), [], [], []
        for words in word_blocks(table["text"]):
            gone = np.zeros(len(words.starts), bool)
            if len(shared):
                places, keys = words.windows(window, lanes=2)
                places = places[contains(shared, keys)]
                gone = covered(len(gone), places, places + window)
            texts.append(without(words, gone))
            counts.append(words.counts)
            removed.append(np.diff(np.append(0, np.cumsum(gone))[words.first]))
        return pa.table({"row": table["row"], "text": pa.chunked_array(texts), "n_words": np.concatenate(counts),
                         "n_removed": np.concatenate(removed)})

    shared_anchors = repeated(by_chunk.applyInArrow(send_anchors, SENT), 1)
    shared_windows = repeated(by_chunk.cogroup(shared_anchors.groupBy("chunk")).applyInArrow(extend, SENT), 2)
    result = StructType([rows.schema["row"], StructField("text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    out = by_chunk.cogroup(shared_windows.groupBy("chunk")).applyInArrow(lambda left, right: cut(left, right), result)
    return unpacked(out, docs, text, replaces_text=True)
