import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationstats.llm.bpe import encode_block, vocabulary, with_byte_tokens, with_decoded_text
from stationstats.llm.packing import packed_sequences, pieces
from stationstats.llm.token_files import read_token_files, write_token_files
from stationstats.llm.tokens import tokenizer_file, with_word_tokens

ODD = [None, "", " ", "\n\n", "a", " a", "a ", "  a  b\n c\n\nd \n", "don't WE'LL 12345 x1y2", "<|endoftext|>", "a<|endoftext|> b <|startoftext|>",
       "é É ß İ Σ ΑΣ ǅ ﬁ é ́x", "a  b　\n c d\x1fe \x85 f", "日本語 🎉👩‍👩‍👧 ½²", "aaaa" * 40, "x" * 3000, "\t\x0b\x0c\r\n z", "!!!??? ...", "\x00\x7f", "word " * 300]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return ODD + [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]


def library_ids(name, texts):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, tokens binary").repartition(3)


def test_word_tokens_equal_the_librarys(spark, texts):
    out = with_word_tokens(frame(spark, texts), tokenizer_file("word_bpe_49k.json"), end_id=2).collect()
    want = library_ids("word_bpe_49k.json", texts)[1]
    for r in out:
        assert np.frombuffer(r["tokens"], "<u4").tolist() == [*want[r["doc_id"]], 2], r["doc_id"]
    assert len(out) == len(texts)


def test_byte_tokens_equal_the_librarys_and_decode(spark, texts):
    content = tokenizer_file("byte_bpe_50k.json")
    encoded = with_byte_tokens(frame(spark, texts), content, decoded=True)
    assert encoded.columns == ["doc_id", "text", "tokens", "decoded"]
    out = with_decoded_text(encoded.withColumnRenamed("decoded", "before"), content)
    tokenizer, want = library_ids("byte_bpe_50k.json", texts)
    for r in out.collect():
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert ids == want[r["doc_id"]], r["doc_id"]
        assert r["decoded"] == r["before"] == tokenizer.decode(ids, skip_special_tokens=False) == (texts[r["doc_id"]] or "")


def test_every_token_encodes_as_the_library_does():
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    vocab, known = vocabulary(tokenizer_file("byte_bpe_50k.json"))
    texts = [tokenizer.decode([i]) for i in range(50256)]
    ids, bounds = encode_block(pa.array(texts), vocab, known)
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [i for e in want for i in e.ids]
    assert np.diff(bounds).tolist() == [len(e.ids) for e in want]


def test_pieces_fill_sequences_without_gaps(spark):
    sizes = np.array([1, 70, 64, 3, 500, 64, 1, 1, 17, 0])
    for length in (64, 100, 4096):
        rows, seen = {}, {}
        for doc, start, size, sequence, offset in pieces(sizes, length):
            rows.setdefault(sequence, []).append((offset, size))
            seen.setdefault(doc, []).append((start, size))
        for parts in (*rows.values(), *seen.values()):
            at = 0
            for start, size in sorted(parts):
                assert start == at and size > 0
                at += size
        totals = [sum(n for _, n in r) for r in rows.values()]
        assert all(n == length or n < length and n.bit_count() == 1 for n in totals)
        assert {d: sum(n for _, n in p) for d, p in seen.items()} == {i: n for i, n in enumerate(sizes.tolist()) if n}


def test_packed_tokens_are_the_documents_tokens(spark, texts):
    content = tokenizer_file("word_bpe_49k.json")
    docs = frame(spark, texts)
    want = {r["doc_id"]: r["tokens"] for r in with_word_tokens(docs, content, end_id=2).collect()}
    out = packed_sequences(docs, content, end_id=2, length=256).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r["doc_id"], r["start"])):
        assert len(got.get(r["doc_id"], b"")) == 4 * r["start"] and len(r["tokens"]) == 4 * r["length"]
        got[r["doc_id"]] = got.get(r["doc_id"], b"") + r["tokens"]
        assert 4 * r["doc_tokens"] == len(want[r["doc_id"]])
    assert got == want
    assert packed_sequences(docs.limit(0), content, end_id=2).collect() == []


def test_files_give_back_every_document_in_order(spark, texts, tmp_path):
    content = tokenizer_file("word_bpe_49k.json")
    docs = frame(spark, texts)
    write_token_files(docs, str(tmp_path / "ids"), content, end_id=1)
    want = library_ids("word_bpe_49k.json", texts)[1]
    start = 0
    for i, r in enumerate(read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()):
        assert (r["doc_id"], r["start"], r["tokens"]) == (i, start, [*want[i], 1])
        start += r["n_tokens"]
    assert i + 1 == len(texts)
    write_token_files(docs.limit(0), str(tmp_path / "none"), content, end_id=1)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def patterned_words(n):
    """Two different words of ``n`` letters whose polynomial hashes modulo 2**64 are equal for any base."""
    bits = [i.bit_count() % 2 for i in range(n)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_patterned_words_keep_their_own_ids(spark):
    texts = [*patterned_words(1024), *patterned_words(2048)]
    for name, encode in (("word_bpe_49k.json", with_word_tokens), ("byte_bpe_50k.json", with_byte_tokens)):
        end = {"end_id": 2} if encode is with_word_tokens else {}
        out = encode(frame(spark, texts).coalesce(1), tokenizer_file(name), **end).collect()
        got = {r["doc_id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in out}
        assert got == {i: [*ids, *end.values()] for i, ids in enumerate(library_ids(name, texts)[1])}
