import math
import random

from stationstats.llm.codes import compress_vectors

SCHEMA = "vec_id long, embedding array<double>, code string"


def codes(rows, parts, entries, rounds, scale):
    """Brute force: every part against every entry of its codebook."""
    whole = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(whole[0][1]) // parts
    cut = [(i, [v[p * size:(p + 1) * size] for p in range(parts)]) for i, v in whole]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else e for n, e in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_matches_brute_force(spark):
    rnd = random.Random(8)
    vectors = [[rnd.gauss(i % 3, 0.5) for _ in range(12)] for i in range(260)]
    vectors += [vectors[5]] * 30 + [[0.0] * 12] * 3 + [None, [1.0] * 11 + [None], [math.nan] * 12, [-math.inf] * 12]
    rows = list(enumerate(vectors))
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    out, books = compress_vectors(frame, parts=4, entries=50, rounds=3, scale=8.0)
    want, want_books = codes(rows, 4, 50, 3, 8.0)
    assert out.columns == ["vec_id", "code", "error"]
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in out.collect()} == want
    assert books.tolist() == want_books


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(2, [0.5, 1.0], "x"), (None, [3.0], "x"), (2, [0.5, 1.0], "x"), (3, [], "x")], SCHEMA)
    out, books = compress_vectors(frame, parts=2, rounds=1)
    assert sorted((str(r["vec_id"]), bytes(r["code"]), r["error"]) for r in out.collect()) == [
        ("2", b"\0\0", 0), ("2", b"\0\0", 0), ("3", b"\2\2", 0), ("None", b"\3\2", 0)]
    out, books = compress_vectors(frame.limit(0))
    assert out.collect() == [] and books.shape == (4, 0, 0)
