"""Packing documents into training sequences of equal length and even cost.

A piece of ``n`` tokens costs time in proportion to ``n`` and, for attention, to ``n``
squared.  Documents go in descending length to the sequence that costs least so far among
those with room; a document is cut only if no sequence has room for all of it.  Each task
packs some two million tokens at a time, so neither a shuffle nor a large buffer is needed.

The room given out is exactly the number of tokens.  What is left after the full sequences
goes to shorter ones whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stationstats.llm.frames import packed, unpacked
from stationstats.llm.tokens import document_ids, little_endian, word_ids
from stationstats.llm.words import word_blocks

SEQUENCE = 4096
# Tokens at which the attention of a piece costs as much as all else.
EVEN_AT = 8192
# Tokens packed together: some 500 sequences.
TOKENS_AT_ONCE = 2 << 20


def sequence_rooms(total: int, length: int) -> np.ndarray:
    """Sequence lengths that add up to ``total``: full ones, then powers of two."""
    rest = total % length
    return np.array([length] * (total // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)


def pieces(sizes: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For documents of ``sizes`` tokens: document, start in it, size, sequence and offset of each piece."""
    room = sequence_rooms(int(sizes.sum()), length)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    for doc in np.argsort(-sizes, kind="stable").tolist():
        start, left = 0, int(sizes[doc])
        while left:
            fits = np.flatnonzero(room >= min(left, length))
            at = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            size = min(left, int(room[at]))
            yield doc, start, size, at, int(used[at])
            used[at] += size
            room[at] -= size
            cost[at] += size + size * size / EVEN_AT
            start, left = start + size, left - size


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE, text: str = "text") -> DataFrame:
    """One row a piece: the other columns of its document, ``tokens`` of the piece as packed
    unsigned 32-bit little-endian integers, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    A document's tokens are those of ``tokenizer`` (see :mod:`.tokens`) and ``end_id``.  Each
    lies in one piece, pieces fill a sequence without gaps, and sequences are ``length`` or
    a smaller power of two long.  Null and empty texts have ``end_id`` alone; repeated rows
    are packed each; an empty table gives none.  Input columns named like the results are
    replaced.
    """
    rows = packed(docs, text)
    schema = StructType([rows.schema["row"], StructField("tokens", BinaryType()), *(
        StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sequence = word_ids(tokenizer), TaskContext.get().partitionId() << 33

        def full(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            row, ids, sizes = pa.chunked_array([h[0] for h in held]), *(np.concatenate(part) for part in list(zip(*held))[1:])
            found = np.array(list(pieces(sizes, length)), np.int64)
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            doc, start, size, at, offset = found.T
            # In this order the pieces follow each other as their tokens do.
            tokens = little_endian(ids, np.append(0, np.cumsum(size)))
            yield from pa.table({"row": row.take(pa.array(doc)), "tokens": tokens, "start": start, "length": size,
                                 "doc_tokens": sizes[doc], "sequence_id": at + sequence, "offset": offset}).to_batches()
            sequence += int(at.max()) + 1

        held, amount = [], 0
        for batch in batches:
            at = 0
            for words in word_blocks(batch["text"]):
                ids, bounds = document_ids(words, known, end_id)
                held.append((batch["row"].slice(at, len(words.texts)), ids, np.diff(bounds)))
                at += len(words.texts)
                amount += len(ids)
                if amount >= TOKENS_AT_ONCE:
                    yield from full(held)
                    held, amount = [], 0
        if held:
            yield from full(held)

    return unpacked(rows.mapInArrow(pack, schema), docs, text)
