"""Exact byte-pair encoding without merging, and decoding by table.

Byte-pair encoding joins neighbours in order of rank until nothing is left to join.  The
outcome can be told without doing so: a row of tokens is the encoding of its text if every
two neighbours stay apart, which depends on those two alone.  So the encoder takes the
longest token that an Aho-Corasick automaton finds at each place, checks it against the
token before, and steps back to a shorter one where they would not stay apart.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from stationstats.llm.frames import packed, unpacked
from stationstats.llm.tokens import MEMORY, Remembered, byte_letters, little_endian
from stationstats.llm.words import Words, text_blocks

# How byte-level vocabularies split a text before encoding.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WIDE_SPACE = "[\u0085   -     　]"


class Vocabulary:
    """A byte-level vocabulary with its merges, from the JSON of the tokenizers library."""

    def __init__(self, content: str):
        file = json.loads(content)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = {letter: byte for byte, letter in byte_letters().items()}
        # Keys have one character a byte.
        self.ids = {"".join(chr(letters[c]) for c in key): i for key, i in file["model"]["vocab"].items() if key not in self.special}
        names = {i: key for key, i in self.ids.items()}
        self.size = {i: len(key) for i, key in names.items()}
        self.rank, self.halves, self.joined = {}, {}, {}
        written = {key: i for key, i in file["model"]["vocab"].items()}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole, left, right = written[left + right], written[left], written[right]
            if max(self.rank.get(left, -1), self.rank.get(right, -1)) >= rank or whole in self.rank:
                raise ValueError("a merge must come after those of its halves, once")
            self.rank[whole], self.halves[whole], self.joined[left, right] = rank, (left, right), rank
        self.automaton = ahocorasick.Automaton()
        for key, i in self.ids.items():
            self.automaton.add_word(key, i)
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        names |= {i: text.encode().decode("latin-1") for text, i in self.special.items()}
        self.table = np.frombuffer("".join(names.get(i, "") for i in range(max(names) + 1)).encode("latin-1"), np.uint8)
        self.offsets = np.append(0, np.cumsum([len(names.get(i, "")) for i in range(max(names) + 1)]))

    def edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stand at one end of ``token`` as it is built, latest first, and
        the rank of the merge that ends each."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.halves:
                return
            until, token = self.rank[token], self.halves[token][side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens while they are built.  Of two merges of
        equal rank the one further left comes first."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) > 4 * MEMORY:
                self.apart.clear()
            rights = list(self.edge(right, 0))
            found = self.apart[left, right] = not any(
                (rank := self.joined.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self.edge(left, 1) for b, b_ends in rights)
        return found

    def encode(self, part: str) -> list[int]:
        """The ids of one part of a text, given with one character a byte."""
        at_place: list[list[int]] = [[] for _ in range(len(part) + 1)]
        for end, token in self.automaton.iter(part):
            at_place[end + 1 - self.size[token]].append(token)
        path: list[int] = []
        at, dead = 0, set()
        while at < len(part):
            choices = at_place[at]
            while choices:  # longest last
                token = choices.pop()
                if at + self.size[token] not in dead and (not path or self.stay_apart(path[-1], token)):
                    path.append(token)
                    at += self.size[token]
                    break
            else:
                dead.add(at)
                at -= self.size[path.pop()]
        return path

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ``ids``, and how many each has."""
        low = self.offsets[ids]
        sizes = self.offsets[ids + 1] - low
        return self.table[np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())], sizes


@lru_cache(maxsize=2)
def vocabulary(content: str) -> tuple[Vocabulary, Remembered]:
    vocab = Vocabulary(content)
    parts: dict[str, list[int]] = {}

    def encode(piece: bytes) -> list[int]:
        if len(parts) > MEMORY:
            parts.clear()
        out = []
        for part in PARTS.findall(piece.decode()):
            if part not in parts:
                parts[part] = vocab.encode(part.encode().decode("latin-1"))
            out += parts[part]
        return out

    return vocab, Remembered(encode)


def spaced_pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges that are encoded apart from each other: each word with one space before
    it, and between them the other white space, of which a last character that is no
    space stands alone before a word."""
    doc_start = np.repeat(words.offsets[:-1], words.counts)
    joined = (words.starts > doc_start) & (words.data[words.starts - 1] == 0x20)
    starts = words.starts - joined
    before = np.maximum(np.append(0, words.ends[:-1])[:len(starts)], doc_start)
    split = np.where(joined, starts, np.maximum(starts - 1, before))
    last = np.where(words.counts > 0, np.append(words.ends, 0)[words.first[1:] - 1], words.offsets[:-1])
    low = np.concatenate([starts, before, split, last])
    high = np.concatenate([words.ends, split, starts, words.offsets[1:]])
    some = np.flatnonzero(high > low)
    some = some[np.argsort(low[some])]
    return low[some], high[some]


def encode_block(texts: pa.Array, vocab: Vocabulary, known: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts, and where each text's begin and end."""
    odd = pc.match_substring_regex(texts, "|".join([WIDE_SPACE, *map(regex.escape, vocab.special)]))
    if not pc.any(odd).as_py():
        words = Words(texts)
        starts, ends = spaced_pieces(words)
        ids, sizes = known.all(words.data, starts, ends)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, words.offsets)]
    out, split = [], regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")")
    for i, rare in enumerate(odd.to_pylist()):
        if not rare:
            out.append(encode_block(texts.slice(i, 1), vocab, known)[0])
            continue
        ids: list[int] = []
        for part in split.split(texts[i].as_py()) if vocab.special else [texts[i].as_py()]:
            ids += [vocab.special[part]] if part in vocab.special else known.encode(part.encode())
        out.append(np.array(ids, np.int32))
    return np.concatenate(out), np.append(0, np.cumsum([len(ids) for ids in out]))


def decoded_texts(vocab: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The text of each document's ids; bytes that are no UTF-8 become replacement characters."""
    data, sizes = vocab.decode(ids)
    raw, ends = data.tobytes(), np.append(0, np.cumsum(sizes))[bounds].tolist()
    return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])], pa.string())


def with_byte_tokens(docs: DataFrame, tokenizer: str, decoded: bool = False, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the ids of each text as packed unsigned 32-bit
    little-endian integers, and on request ``decoded``, the text that these ids give.

    ``tokenizer`` is the content of a byte-level JSON file.  Null and empty texts have no
    ids; repeated rows and an empty table need no care; input columns named like the
    results are replaced.
    """
    rows = packed(docs, text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, known = vocabulary(tokenizer)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                ids, bounds = encode_block(texts, vocab, known)
                out = {"row": batch["row"].slice(at, len(texts)), "text": texts, "tokens": little_endian(ids, bounds)}
                yield pa.record_batch(out | ({"decoded": decoded_texts(vocab, ids, bounds)} if decoded else {}))
                at += len(texts)

    schema = StructType([*rows.schema, StructField("tokens", BinaryType()), *[StructField("decoded", StringType())] * decoded])
    return unpacked(rows.mapInArrow(encode, schema), docs, text, replaces_text=True)


def with_decoded_text(docs: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """``docs`` with ``decoded``, the text of packed ids; null counts as no ids."""
    rows = packed(docs, tokens)
    schema = StructType([*rows.schema, StructField("decoded", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer)[0]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                packs = part["text"].to_pylist()
                bounds = np.append(0, np.cumsum([len(p) // 4 for p in packs]))
                ids = np.frombuffer(b"".join(packs), "<u4").astype(np.int64)
                yield pa.record_batch({"row": part["row"], "text": part["text"], "decoded": decoded_texts(vocab, ids, bounds)})

    return unpacked(rows.mapInArrow(decode, schema), docs, tokens, replaces_text=True)
