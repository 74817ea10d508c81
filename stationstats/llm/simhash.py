"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingles' hashes
have it.  Documents within ``radius`` differing bits are linked.  To find those links
without comparing all fingerprints, each is looked up under 2**(radius+1) - 1 masks.
The masks come from one random binary code word a bit: mask ``v`` keeps the bits whose
word has an odd product with ``v``.  Up to ``radius`` words always leave some ``v`` with
an even product for them all, so two fingerprints within the radius agree under that mask:
no link is missed.

Links go between different fingerprints only; equal ones are one class from the start.
Within a group that agrees under a mask each fingerprint is tied to one representative,
so a group of any size gives no more links than members.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stationstats.llm.frames import packed, unpacked
from stationstats.llm.graph import connected_components
from stationstats.session import checkpoint_dir

BITS = 64
HASH_SEED = 42
# Groups beyond this are first split by bands of bits, of which links share at least one.
BANDED_FROM = 4096


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles; zero without a word."""
    words = text.encode().lower().split()  # bytes: changes A-Z only and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """Masks of which any two 64-bit values within ``radius`` bits agree under one at least."""
    rnd = random.Random(seed)
    codes = [rnd.randrange(1, 2 << radius) for _ in range(BITS)]
    masks = [sum((v & code).bit_count() % 2 << i for i, code in enumerate(codes)) for v in range(1, 2 << radius)]
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def near(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """Stars of links that connect all of ``values`` within ``radius`` of each other.
    Each value is compared only with those that no earlier one has reached."""
    left = values
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            close = np.bitwise_count(left ^ queue.pop()) <= radius
            if close.any():
                yield left[close], root
                queue.extend(left[close])
                left = left[~close]


def near_in_large(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """As :func:`near`, over groups that share one of ``radius + 1`` bands of bits."""
    edges = np.linspace(0, BITS, radius + 2).astype(int)
    for low, high in zip(edges, edges[1:]):
        band = (values >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        order = np.argsort(band, kind="stable")
        for group in np.split(values[order], np.flatnonzero(np.diff(band[order])) + 1):
            yield from near(group, radius)


def links_of_groups(radius: int):
    """Reads fingerprints sorted by mask and masked value; gives their links."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, open_values = None, []

        def close(values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            values = np.concatenate(values).view(np.uint64)
            found = list((near if len(values) < BANDED_FROM else near_in_large)(values, radius)) if len(values) > 1 else []
            if found:
                yield pa.record_batch({
                    "a": np.concatenate([members for members, _ in found]).view(np.int64),
                    "b": np.repeat(np.array([root for _, root in found], np.uint64), [len(m) for m, _ in found]).view(np.int64)})

        for batch in batches:
            mask, key, value = (np.asarray(batch[name]) for name in ("mask", "key", "value"))
            if not len(key):
                continue
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(key))
            if open_key is not None and open_key != (mask[0], key[0]):
                yield from close(open_values)
                open_values = []
            open_values.append(value[:ends[0]])
            if len(starts) > 1:
                yield from close(open_values)
                for i in np.flatnonzero(ends[1:-1] - starts[1:-1] > 1) + 1:
                    yield from close([value[starts[i]:ends[i]]])
                open_values = [value[starts[-1]:]]
            open_key = mask[-1], key[-1]
        if open_values:
            yield from close(open_values)

    return links


def simhash_components(docs: DataFrame, shingle: int, radius: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (long) and ``component_id``, the smallest ``id``
    reachable over links of at most ``radius`` differing bits, the document's own included.

    Texts are compared by ``shingle`` consecutive words, A-Z lower-cased; shorter ones by
    all their words.  Null, empty and blank texts have fingerprint zero and are linked like
    any other.  Rows with a null id get the smallest id of their component, null if it has
    none; repeated rows share a component.  An empty table stays empty.
    """
    checkpoint_dir(docs.sparkSession)
    rows = packed(docs, text)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"row": batch["row"], "fingerprint": pa.array(
                [fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())})

    # Reliable, so that texts are read once; a row is little more than its id.
    prints = rows.mapInArrow(fingerprints, StructType([rows.schema["row"], StructField("fingerprint", LongType())])).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(F.col("row").getField(id)).alias("least"))
    masked = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                       for i, mask in enumerate(covering_masks(radius))))
    groups = (classes.select("fingerprint", F.explode(masked).alias("at"))
              .select("at.mask", "at.key", F.col("fingerprint").alias("value"))
              .repartition("mask", "key").sortWithinPartitions("mask", "key"))
    roots = connected_components(groups.mapInArrow(links_of_groups(radius), "a long, b long"))
    named = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    component = named.join(smallest, "root").select("fingerprint", "component_id")
    return unpacked(prints.join(component, "fingerprint"), docs.drop(text), text)
