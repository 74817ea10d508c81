"""Finding benchmark items in documents by winnowed fingerprints.

A passage counts as found when ``WINDOW`` consecutive words of an item stand in a document.
Of the short word sequences in such a window only the one with the least hash is kept: its
fingerprint.  A window has the same fingerprint wherever it stands, so no shared passage is
missed, and neighbouring windows mostly share theirs.  Fingerprints of documents are looked
up in a bitmap of the benchmark's, which has a fixed size.  Where one is there, the windows
around it are joined with the benchmark's by fingerprint and words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from stationstats.llm.frames import column, packed, unpacked
from stationstats.llm.licences import IS_TERM, LOWER
from stationstats.llm.words import Words, text_blocks
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.session import checkpoint_dir

WINDOW = 10
GRAM = 5
# Size of the bitmap: 4 MB.
BITMAP_BITS = 25

PLACE = StructType([StructField("first_word", IntegerType()), StructField("size", IntegerType()),
                    StructField("print", LongType()), StructField("words", StringType())])
PLACES = pa.struct([("first_word", pa.int32()), ("size", pa.int32()), ("print", pa.int64()), ("words", pa.string())])


def fingerprints(words: Words, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of ``size`` words, and the window's fingerprint.
    Windows shorter than ``WINDOW`` are hashed whole."""
    if size < WINDOW:
        places, keys = words.windows(size, hashes=hashes)
        return places, keys[:, 0]
    grams = np.zeros(len(words.starts) + size, np.uint64)
    places, keys = words.windows(GRAM, hashes=hashes)
    grams[places] = keys[:, 0]
    last = np.repeat(words.first[1:], words.counts)
    places = np.flatnonzero(np.arange(len(last)) + size <= last)
    least = grams[places]
    for shift in range(1, size - GRAM + 1):
        least = np.minimum(least, grams[places + shift])
    return places, least


def described(words: Words, places: np.ndarray, size: int, prints: np.ndarray) -> list[dict]:
    """Windows as rows: their place in the document, fingerprint and words."""
    raw, starts, ends = words.data.tobytes(), words.starts.tolist(), words.ends.tolist()
    document = np.searchsorted(words.first, places, side="right") - 1
    return [{"first_word": first, "size": size, "print": key, "words": b" ".join(
                raw[a:b] for a, b in zip(starts[at:at + size], ends[at:at + size])).decode()}
            for at, first, key in zip(places.tolist(), (places - words.first[document]).tolist(), prints.view(np.int64).tolist())]


def item_windows(items: DataFrame, id: str, text: str) -> DataFrame:
    """``item``, and a window of its words each; shorter items are one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                words, rows, owners = Words(texts, IS_TERM, LOWER), [], []
                hashes = words.hashes()
                for size in sorted(set(np.minimum(words.counts, WINDOW).tolist()) - {0}):
                    places, prints = fingerprints(words, size, hashes)
                    document = np.searchsorted(words.first, places, side="right") - 1
                    own = (size == WINDOW) | (words.counts[document] == size)
                    rows += described(words, places[own], size, prints[own])
                    owners.append(document[own])
                items = batch["item"].slice(at, len(texts)).take(pa.array(np.concatenate([*owners, np.empty(0, np.int64)]).astype(np.int64)))
                yield pa.record_batch({"item": items, "window": pa.array(rows, PLACES)})
                at += len(texts)

    rows = items.select(column(id).cast("string").alias("item"), F.coalesce(column(text), F.lit("")).alias("text"))
    schema = StructType([StructField("item", StringType()), StructField("window", PLACE)])
    return rows.mapInArrow(cut, schema).select("item", "window.size", "window.print", "window.words").distinct().checkpoint()


def bitmap(windows: DataFrame) -> np.ndarray:
    """Which leading bits the fingerprints of ``windows`` have."""
    bit = F.shiftrightunsigned("print", 64 - BITMAP_BITS) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for part, held in parts.collect():  # all together as large as the bitmap at most
        bits[(part - 1) * len(held):part * len(held)] = np.frombuffer(held, np.uint8)
    return bits


def find_items(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents of ``docs`` with the passages that they share with ``items``.

    The first table has the columns of ``docs`` but ``text``, and ``n_words``, ``n_hit`` (words
    in shared passages), ``passages`` (first word, from 0, and size of each shared window) and
    ``found``, a number for the set of items met, null if none is.  The second table gives the
    ``items`` of each ``found``: a phrase that many items share is then not listed anew for
    every document.

    Words are letters, digits and characters beyond ASCII; A-Z count as a-z.  Null and empty
    texts have no words; nor do such items, and they are never found.  Repeated rows get the
    same result; repeated ids of items count once, and items without an id are hit but not
    listed.  Empty tables give no rows or no hits.  Input columns named like the results are
    replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    windows = item_windows(items, item_id, text)
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    shared = spark.sparkContext.broadcast(bitmap(windows))
    rows = packed(docs, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                words = Words(texts, IS_TERM, LOWER)
                hashes, found = words.hashes(), [[] for _ in range(len(texts))]
                for size in sizes:
                    places, prints = fingerprints(words, size, hashes)
                    bit = (prints >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                    known = (shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
                    places = places[known]
                    for document, place in zip((np.searchsorted(words.first, places, side="right") - 1).tolist(),
                                               described(words, places, size, prints[known])):
                        found[document].append(place)
                yield pa.record_batch({"row": batch["row"].slice(at, len(texts)), "n_words": words.counts,
                                       "places": pa.array(found, pa.list_(PLACES))})
                at += len(texts)

    schema = StructType([rows.schema["row"], StructField("n_words", LongType()), StructField("places", ArrayType(PLACE))])
    scanned = rows.mapInArrow(scan, schema).withColumn("document", F.monotonically_increasing_id()).checkpoint()
    places = scanned.select("document", F.explode("places").alias("place")).select("document", "place.*")

    key = ["print", "words"]
    owners = (windows.join(places.select(*key).distinct(), key, "left_semi")
              .groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("owners")))
    groups = owners.select("owners").distinct().withColumn("group", F.monotonically_increasing_id()).checkpoint()
    hits = places.join(broadcast_if_bounded(owners.join(groups, "owners").select(*key, "group"), 200_000), key)
    passages = F.array_sort(F.collect_list(F.struct("first_word", "size")))
    met = hits.groupBy("document").agg(passages.alias("passages"), F.array_sort(F.collect_set("group")).alias("groups")).checkpoint()
    sets = met.select("groups").distinct().withColumn("found", F.monotonically_increasing_id()).checkpoint()
    listed = (sets.select("found", F.explode("groups").alias("group")).join(groups, "group").select("found", F.explode_outer("owners").alias("item"))
              .groupBy("found").agg(F.array_sort(F.collect_set("item")).alias("items")))

    def add(state, place):
        end = place["first_word"] + place["size"]
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["n"] + F.greatest(F.lit(0), end - F.greatest(state["end"], place["first_word"]))).alias("n"))

    n_hit = F.aggregate("passages", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda s: s["n"].cast("long"))
    met = met.join(sets, "groups").select("document", "passages", "found", n_hit.alias("n_hit"))
    out = scanned.join(met, "document", "left").select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("passages", F.array().cast("array<struct<first_word:int,size:int>>")).alias("passages"), "found")
    return unpacked(out, docs.drop(text)), listed
