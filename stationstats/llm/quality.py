"""Choosing documents that read like trusted ones.

Each document gets the log-likelihood ratio of its hashed n-grams between two
multinomials, one counted over trusted documents and one over the whole raw corpus,
divided by its number of n-grams.  N-grams are four consecutive UTF-8 bytes: words of
many languages have a long tail that most documents extend, their letters do not.  A
document below the threshold is rejected, as is one that is short or mostly repeats
itself.

A fluent text with some abuse in it reads like a trusted one on the whole.  So its words are
weighed too, by the same kind of ratio between documents known to be harmful and trusted ones:
a document with several words that mark harmful ones is rejected.  Ratios are rounded to fixed point before they are added, so that a document's
verdict does not depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from stationstats.llm.frames import column, packed, unpacked
from stationstats.llm.licences import IS_TERM, LOWER
from stationstats.llm.words import IS_WORD, Words, mixed, text_blocks, word_blocks
from stationstats.session import checkpoint_dir

BUCKETS = 1 << 16
NGRAM = 4
REPEAT_WINDOW = 8
FIXED_POINT = 1 << 24
MAX_TRUSTED = 20_000
# Mean ratio of an n-gram, in nats.
THRESHOLD = -0.5

# A word marks harmful documents if at least this many and this share of them have it, and if
# it is e**3 = 20 times as frequent there as in trusted ones.
MIN_HARMFUL, HARMFUL_SHARE, HARMFUL_RATIO = 5, 0.02, 3.0
# Such words that a document is rejected for: this many and this share of its words.
HARMFUL_WORDS, HARMFUL_DENSITY = 2, 0.002

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

COUNTS = "trusted boolean, counts binary"
MEASURES = {"n_words": LongType(), "word_chars": LongType(), "n_symbols": LongType(), "n_dup_lines": LongType(),
            "n_repeat_words": LongType(), "score": DoubleType(), "base_failed": BooleanType(), "kept": BooleanType()}


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte of a block, and where each document's end:
    n-grams reach over the end of a document, and those that do are left out."""
    padded = np.append(words.data, np.zeros(NGRAM, np.uint8)).astype(np.uint32)
    value = np.zeros(len(words.data), np.uint32)
    for i in range(NGRAM):
        value |= padded[i:i + len(value)] << np.uint32(8 * i)
    ends = np.maximum(words.offsets[1:] - NGRAM + 1, words.offsets[:-1])
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(16), ends


def within(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each range."""
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[ends] - sums[starts]


def repeat_words(words: Words) -> np.ndarray:
    """Per document, the words in windows that it holds twice or more."""
    document = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    places, keys = words.windows(REPEAT_WINDOW)
    keys = keys[:, 0] + mixed(document[places] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    steps = np.zeros(len(document) + 1, np.int64)
    found = places[np.union1d(order[1:][same], order[:-1][same])]
    np.add.at(steps, found, 1)
    np.add.at(steps, found + REPEAT_WINDOW, -1)
    return within(np.cumsum(steps[:-1]) > 0, words.first[:-1], words.first[1:])


def repeat_lines(words: Words) -> list[int]:
    """Per document, the lines with a word that equal an earlier one."""
    raw, out = words.data.tobytes(), []
    for start, end in zip(words.offsets, words.offsets[1:]):
        lines = [line for line in raw[start:end].split(b"\n") if line and not line.isspace()]
        out.append(len(lines) - len(set(lines)))
    return out


def sampled_ids(known: DataFrame, id: str) -> DataFrame:
    """At most ``MAX_TRUSTED`` of the ids in ``known``, chosen by their hash."""
    ids = known.select(column(id).alias("id")).where("id is not null").distinct()
    return ids.orderBy(F.xxhash64("id"), "id").limit(MAX_TRUSTED)


def harmful_words(docs: DataFrame, harmful: DataFrame, trusted: DataFrame, id: str, text: str) -> np.ndarray:
    """Hashes of the words that mark the ``harmful`` documents.  Both sides are samples of
    bounded size, and words are counted in distinct texts."""
    known = sampled_ids(harmful, id).withColumn("harmful", F.lit(True)).union(sampled_ids(trusted, id).withColumn("harmful", F.lit(False)))
    texts = docs.select(column(id).alias("id"), column(text).alias("text")).where("text is not null")
    # One document of each text, found without moving the texts.
    chosen = (texts.join(F.broadcast(known), "id").groupBy(F.xxhash64("text").alias("text"))
              .agg(F.min("id").alias("id"), F.max("harmful").alias("harmful")).select("id", "harmful"))
    texts = texts.join(F.broadcast(chosen), "id").select("text", "harmful")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                block = Words(texts, IS_TERM, LOWER)
                held = [np.unique(h).view(np.int64) for h in np.split(block.hashes(), block.first[1:-1])][:len(texts)]
                yield pa.record_batch({"harmful": batch["harmful"].slice(at, len(texts)), "words": pa.array(held, pa.list_(pa.int64()))})
                at += len(texts)

    marked = texts.mapInArrow(words, "harmful boolean, words array<long>").checkpoint()
    total = dict(marked.groupBy("harmful").count().collect())
    bad, good = F.count_if("harmful"), F.count_if(~F.col("harmful"))
    ratio = F.log((bad + 0.5) / (total.get(True, 0) + 1)) - F.log((good + 0.5) / (total.get(False, 0) + 1))
    least = max(MIN_HARMFUL, HARMFUL_SHARE * total.get(True, 0))
    found = marked.select("harmful", F.explode("words").alias("word")).groupBy("word").agg(bad.alias("n"), ratio.alias("ratio"))
    return np.array([r["word"] for r in found.where((F.col("n") >= least) & (F.col("ratio") >= HARMFUL_RATIO)).collect()], np.int64).view(np.uint64)


def ngram_ratios(docs: DataFrame, trusted: DataFrame, id: str, text: str) -> np.ndarray:
    """The log ratio of each bucket's share of the trusted documents to its share of all,
    in fixed point.  Every document counts; a task sends two arrays of fixed size."""
    known = sampled_ids(trusted, id).withColumn("trusted", F.lit(True))
    marked = (docs.select(column(id).alias("id"), column(text).alias("text"))
              .join(F.broadcast(known), "id", "left").select("text", F.col("trusted").isNotNull().alias("trusted")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for flag in (False, True):
                part = batch.filter(pa.compute.equal(batch["trusted"], flag))
                for words in word_blocks(part["text"]):
                    buckets, ends = ngrams(words)
                    edges = np.zeros(len(buckets) + 1, np.int64)
                    np.add.at(edges, words.offsets[:-1], 1)
                    np.add.at(edges, ends, -1)
                    counts[int(flag)] += np.bincount(buckets[np.cumsum(edges[:-1]) > 0], minlength=BUCKETS)
        yield pa.record_batch({"trusted": [False, True], "counts": [row.tobytes() for row in counts]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        return pa.table({"trusted": table["trusted"][:1], "counts": [total.tobytes()]})

    # Partial sums first: no task adds up more than a share of the arrays.
    parts = marked.mapInArrow(count, COUNTS).withColumn("part", F.spark_partition_id() % 64)
    sums = parts.groupBy("part", "trusted").applyInArrow(add, COUNTS).groupBy("trusted").applyInArrow(add, COUNTS)
    counts = {row["trusted"]: np.frombuffer(row["counts"], np.int64) for row in sums.collect()}
    target = counts.get(True, np.zeros(BUCKETS, np.int64))
    if not target.sum():
        return np.zeros(BUCKETS, np.int64)
    raw = target + counts.get(False, 0)
    # One extra count a bucket on either side, with the raw corpus brought to the target's
    # size: an n-gram too rare to be expected in the target then says nothing by its absence.
    expected = raw * (target.sum() / raw.sum())
    return np.rint(np.log((target + 1) / (expected + 1)) * FIXED_POINT).astype(np.int64)


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, id: str = "doc_id",
                  text: str = "text", harmful: DataFrame | None = None) -> DataFrame:
    """``docs`` with measures of each text and whether it is ``kept``.

    ``trusted`` lists, by ``id``, documents of ``docs`` known to be good; at most
    ``MAX_TRUSTED`` of them, chosen by a hash of the id, set the target.  Without any,
    every score is zero.  ``base_failed`` marks texts under 20 words and those with more
    than 30 % of their words in repeated windows; the others are kept if their ``score``
    reaches ``threshold`` and they do not hold several words that mark the documents listed in
    ``harmful``, of which as many are sampled.  Null and empty texts score zero and fail; repeated rows get
    the same verdict; an empty table stays empty.  Input columns named like the results
    are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    ratios = ngram_ratios(docs, trusted, id, text)
    marks = np.empty(0, np.uint64) if harmful is None else harmful_words(docs, harmful, trusted, id, text)
    rows = packed(docs, text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in word_blocks(batch["text"]):
                starts, ends = words.offsets[:-1], words.offsets[1:]
                lead = (words.data & 0xC0) != 0x80
                buckets, last = ngrams(words)
                score = within(ratios[buckets], starts, last) / FIXED_POINT / np.maximum(last - starts, 1)
                n_words, repeats = words.counts, repeat_words(words)
                failed = (n_words < 20) | (100 * repeats > 30 * n_words)
                terms = Words(words.texts, IS_TERM, LOWER)
                abuse = within(np.isin(terms.hashes(), marks), terms.first[:-1], terms.first[1:]) if len(marks) else np.zeros(len(n_words))
                abusive = (abuse >= HARMFUL_WORDS) & (abuse >= HARMFUL_DENSITY * n_words)
                yield pa.record_batch({
                    "row": batch["row"].slice(at, len(n_words)), "n_words": n_words,
                    "word_chars": within(lead & IS_WORD[words.data], starts, ends),
                    "n_symbols": within(IS_SYMBOL[words.data], starts, ends), "n_dup_lines": repeat_lines(words),
                    "n_repeat_words": repeats, "score": score, "base_failed": failed,
                    "kept": ~failed & ~abusive & (score >= threshold), "text": words.texts})
                at += len(n_words)

    schema = StructType([rows.schema["row"], *(StructField(k, v) for k, v in MEASURES.items()), rows.schema["text"]])
    return unpacked(rows.mapInArrow(measure, schema), docs, text, replaces_text=True)
