"""Whole-table queries over small tables against plain Python, digests and sums included."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationstats.llm import queries
from stationstats.llm.licences import PHRASES

from .test_centroids import clusters, usable
from .test_codes import codes
from .test_contamination import shared
from .test_licences import words_of
from .test_passages import WORD, kept_words
from .test_privacy import BASE, plain_spans
from .test_quality import measures
from .test_simhash import plain_components, plain_fingerprint
from .test_tokens import library_ids


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def some_texts():
    """Texts with shared passages, copies, licence phrases, and addresses made up for the test."""
    rnd = random.Random(21)
    words = [f"{a}{b}" for a in ("né", "Wort", "word", "tail,", "x#") for b in range(40)]
    passage, benchmark = " ".join(rnd.choices(words, k=50)), " ".join(rnd.choices(words, k=14))
    extras = [passage, benchmark, "licensed under CC BY-NC 4.0", "GNU General Public License", "All rights reserved.", "a.person@site.example",
              "call +49 (30) 123-4567", "4111 1111 1111 1111", "10.0.0.255", "line\nline\nother line\n", "same words again and again " * 9]
    texts = [None, "", " \t\n", "one", "é", "<|endoftext|>", "cc by", passage]
    texts += [" ".join([*rnd.choices(words, k=rnd.randrange(120)), *rnd.sample(extras, 3), *rnd.choices(words, k=30)]) for _ in range(40)]
    texts += [texts[-1], texts[-1] + " more", " ".join(rnd.choices(words, k=6000))]
    return texts, benchmark


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    rnd = random.Random(22)
    texts, benchmark = some_texts()
    vectors = [[float(np.float32(rnd.gauss(0, 0.3))) for _ in range(64)] for _ in range(320)]
    vectors += [vectors[0], vectors[0], None, [math.nan] * 64, [None] * 64]
    labels = [rnd.choice([None, 0, 1, 2]) for _ in vectors]
    items = [(1, benchmark), (2, "one"), (10, f"{benchmark} and more"), (3, None)]
    urls = [None, "no url", "http://A.example.NET/en/1?x", "http://example.com/de/2", "https://b.org/fr/3", "https://b.org/4#y", "http://x.net"]
    ids = list(range(len(texts)))
    content = {
        "documents": {"doc_id": pa.array(ids), "text": pa.array(texts), "lang": pa.array(["en"] * len(ids)),
                      "source": pa.array(["web"] * len(ids)), "n_chars": pa.array([len(t or "") for t in texts])},
        "labels": {"doc_id": pa.array(ids[8:28]), "quality": pa.array([1] * 20, pa.int32()), "toxic": pa.array([0] * 20, pa.int32())},
        "embeddings": {"vec_id": pa.array(range(len(vectors))), "embedding": pa.array(vectors, pa.list_(pa.float32())),
                       "label": pa.array(labels, pa.int32())},
        "benchmark": {"item_id": pa.array([i for i, _ in items]), "text": pa.array([t for _, t in items])},
        "pages": {"page_id": pa.array(range(len(urls))), "url": pa.array(urls), "html": pa.array(["<p>x</p>"] * len(urls))},
    }
    for name, columns in content.items():
        pq.write_table(pa.table(columns), root / f"{name}.parquet")
    return {"root": str(root), "texts": texts, "vectors": vectors, "labels": labels, "items": items}


def by_id(rows, key="doc_id"):
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_licence_scan(spark, tables):
    got = by_id(queries.licence_scan(spark, tables["root"]).collect())
    for i, text in enumerate(tables["texts"]):
        words, r = words_of(text), got[i]
        places = [(at, p.label) for p in PHRASES for at in range(len(words)) if words[at:at + len(p.words.split())] == p.words.split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        assert tuple(r[1:6]) == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        notices = {"cc-by-nc-4.0"} if "CC BY-NC 4.0" in (text or "") else set()
        assert r["labels"] == ",".join(sorted(labels | notices)) and r["score"] == pytest.approx(1.0 if places else 0.0)


def test_training_sequences(spark, tables):
    rows = queries.training_sequences(spark, tables["root"]).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, ids in enumerate(library_ids(queries.WORD_TOKENIZER, tables["texts"])[1]):
        ids, at = [*ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), crc32(ids[at:at + r["length"]]))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 4096


def test_url_verdicts(spark, tables):
    got = by_id(queries.url_verdicts(spark, tables["root"]).collect(), "page_id")
    assert [tuple(got[i][1:5]) for i in range(len(got))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/2", "example.com/de/", "block"), ("b.org", "/fr/3", "org/fr/", "allow"), ("b.org", "/4", None, "allow"),
        ("x.net", "", None, "allow")]


def test_passage_removal(spark, tables):
    got = by_id(queries.passage_removal(spark, tables["root"]).collect())
    for i, (text, kept) in enumerate(zip(tables["texts"], kept_words(tables["texts"], 35))):
        n = len(WORD.findall(text or ""))
        assert tuple(got[i]) == (i, n, n - len(kept), sha256(" ".join(kept)))


def test_near_duplicates(spark, tables):
    got = by_id(queries.near_duplicates(spark, tables["root"]).collect())
    values = [plain_fingerprint(t, 4) for t in tables["texts"]]
    want = plain_components(range(len(values)), values, 4)
    assert [tuple(got[i]) for i in range(len(values))] == [(i, f"{v:016x}", c) for i, (v, c) in enumerate(zip(values, want))]


def test_quality_verdicts(spark, tables):
    got = by_id(queries.quality_verdicts(spark, tables["root"]).collect())
    for i, text in enumerate(tables["texts"]):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == measures(text)
        assert not (r["base_failed"] and r["kept"])


def whole(vectors, scale):
    return {i: [math.floor(scale * x) for x in v] for i, v in enumerate(vectors) if usable(v, 64)}


def test_nearest_vectors(spark, tables):
    vectors = whole(tables["vectors"], 256)
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, queries.nearest_vectors(spark, tables["root"]).collect())) == want


def test_byte_token_round_trip(spark, tables):
    got = by_id(queries.byte_token_round_trip(spark, tables["root"]).collect())
    tokenizer, encoded = library_ids(queries.BYTE_TOKENIZER, tables["texts"])
    for i, ids in enumerate(encoded):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[i]) == (i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))


def test_token_file_round_trip(spark, tables):
    got, start = by_id(queries.token_file_round_trip(spark, tables["root"]).collect()), 0
    for i, ids in enumerate(library_ids(queries.WORD_TOKENIZER, tables["texts"])[1]):
        ids = [*ids, 1]
        assert tuple(got[i]) == (i, start, len(ids), crc32(ids))
        start += len(ids)


def test_personal_data(spark, tables):
    got = by_id(queries.personal_data(spark, tables["root"]).collect())
    kinds = list(BASE)
    for i, text in enumerate(tables["texts"]):
        spans = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in plain_spans(text)]
        count = Counter(s.split(":")[0] for s in spans)
        assert tuple(got[i][1:6]) == (*(count[k] for k in kinds), sha256(",".join(spans)))
        assert [s for s in got[i]["spans"].split(",") if s and not s.startswith("term:")] == spans


def test_vector_clusters(spark, tables):
    want, centres = clusters(list(enumerate(tables["vectors"])), 16, 3, 64, 64)
    inertia = Counter()
    for cluster, distance in want.values():
        inertia[cluster] += distance
    rows = {(i, c, d, inertia[c], sum(inertia.values()), sha256(",".join(map(str, centres[c])))) for i, (c, d) in want.items()}
    assert set(map(tuple, queries.vector_clusters(spark, tables["root"]).collect())) == rows


def test_benchmark_contamination(spark, tables):
    got = by_id(queries.benchmark_contamination(spark, tables["root"]).collect())
    for i, text in enumerate(tables["texts"]):
        n_words, n_hit, items = shared(text, tables["items"])
        assert tuple(got[i]) == (i, n_words, n_hit, len(items), sha256(",".join(sorted(items))), n_hit > 0)
    assert any(r["n_items"] > 1 for r in got.values())


def test_vector_codes(spark, tables):
    want, books = codes(list(enumerate(tables["vectors"])), 4, 256, 4, 1024)
    lost = Counter()
    for i, (_, error) in want.items():
        lost[tables["labels"][i]] += error
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry))
    rows = {(i, code.hex(), error, lost[tables["labels"][i]], digest) for i, (code, error) in want.items()}
    assert set(map(tuple, queries.vector_codes(spark, tables["root"]).collect())) == rows
