"""Token ids of documents by a public tokenizer file.

Encoding costs far more than reading a text, and most words of a corpus come again and
again.  So a block of documents is encoded word by word: each distinct part of a word once,
its ids then copied to every place where it stands.  That gives the same ids as encoding whole
texts, because the tokenizer drops white space and never merges across it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from stationstats.llm.frames import packed, unpacked
from stationstats.llm.words import IS_WORD, Words, distinct_ranges, word_blocks

# Distinct parts whose ids a task remembers; beyond it starts afresh.
MEMORY = 300_000

# Kinds of bytes.  The tokenizer splits a word where its kind changes and at each digit.
# Words with a rare byte may follow other rules and are encoded whole: contractions,
# special tokens and characters beyond the letters that UTF-8 begins with C3.
LETTER, DIGIT, SIGN, RARE = range(4)
KIND = np.full(256, RARE, np.uint8)
KIND[0x21:0x7F] = SIGN
KIND[[*b"'<"]] = RARE
KIND[[*range(0x30, 0x3A)]] = DIGIT
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = LETTER
HAS_RARE = re.compile(rb"[\x00-\x20'<\x7f\xc2\xc4-\xff]|\xc3[\x97\xb7]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Remembered:
    """Ids of byte strings, each distinct one encoded once by ``encode``."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def place(self, key: bytes) -> int:
        found = self.places.get(key)
        if found is None:
            self.ids.extend(self.encode(key))
            self.ends.append(len(self.ids))
            found = self.places[key] = len(self.places)
        return found

    def all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the byte ranges ``starts`` to ``ends`` one after the other, and how
        many each has."""
        if len(self.places) > MEMORY:
            self.forget()
        contents, which = distinct_ranges(data, starts, ends)
        places = np.array([self.place(part) for part in contents], np.int64)
        ids, ends = np.asarray(self.ids), np.asarray(self.ends)
        low = ends[places][which]
        sizes = ends[places + 1][which] - low
        shift = low - (np.cumsum(sizes) - sizes)
        return ids[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


@lru_cache(maxsize=2)
def word_ids(content: str) -> Remembered:
    """Ids of the parts of words that :func:`word_parts` gives."""
    whole = Tokenizer.from_str(content)
    whole.no_truncation()
    whole.no_padding()
    letters, model = byte_letters(), whole.model

    def encode(part: bytes) -> list[int]:
        if HAS_RARE.search(part):
            return whole.encode(part.decode(), add_special_tokens=False).ids
        return [t.id for t in model.tokenize(part.decode("latin-1").translate(letters))]

    return Remembered(encode)


def word_parts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a block in lower case, and the ranges in it that are encoded apart.
    Words with a rare byte are one range each and keep their case."""
    data = words.data
    kind = KIND[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    low = data[second]
    kind[second] = np.where((low == 0x97) | (low == 0xB7), RARE, LETTER)
    lower = data + np.uint8(0x20) * ((data >= 0x41) & (data <= 0x5A))
    lower[second] = low + np.uint8(0x20) * (low < 0x9F)
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    cut &= IS_WORD[data]
    rare = np.append(0, np.cumsum((kind == RARE) & IS_WORD[data]))
    rare = np.flatnonzero(rare[words.ends] > rare[words.starts])
    for start, end in zip(words.starts[rare].tolist(), words.ends[rare].tolist()):
        cut[start:end], lower[start:end] = False, data[start:end]
    cut[words.starts] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], 0)
    ends[np.searchsorted(starts, words.starts[1:]) - 1] = words.ends[:-1]
    ends[-1:] = words.ends[-1:]
    return lower, starts, ends


def document_ids(words: Words, known: Remembered, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block of documents, ``end_id`` after each, and where each begins and ends."""
    data, starts, ends = word_parts(words)
    ids, sizes = known.all(data, starts, ends)
    bounds = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, words.offsets)]
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def little_endian(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each document's ids as unsigned 32-bit little-endian integers."""
    ids = ids.astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((4 * bounds).astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())


def with_word_tokens(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the ids of each text followed by ``end_id``, as packed
    unsigned 32-bit little-endian integers.

    ``tokenizer`` is the content of a JSON file for the tokenizers library that lower-cases
    and drops white space.  Null and empty texts have ``end_id`` alone; repeated rows and an
    empty table need no care; an input column named ``tokens`` is replaced.
    """
    rows = packed(docs, text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        for batch in batches:
            at = 0
            for words in word_blocks(batch["text"]):
                ids, bounds = document_ids(words, known, end_id)
                yield pa.record_batch({"row": batch["row"].slice(at, len(words.texts)), "text": words.texts,
                                       "tokens": little_endian(ids, bounds)})
                at += len(words.texts)

    schema = StructType([*rows.schema, StructField("tokens", BinaryType())])
    return unpacked(rows.mapInArrow(encode, schema), docs, text, replaces_text=True)
