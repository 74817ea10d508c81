import math
import random

from stationstats.llm import search
from stationstats.llm.search import nearest


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 90)
    monkeypatch.setattr(search, "QUERY_ROWS", 7)
    rnd = random.Random(4)
    vectors = [[rnd.gauss(0, 1) for _ in range(12)] for _ in range(250)]
    vectors += [vectors[3]] * 20 + [None, [], [1.0, None], [math.nan] * 12, [math.inf] * 12, [0.5] * 5, [0.0] * 12]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + [(None, [9.0] * 12, "x")], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in nearest(frame, frame.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {q: [(-s, i) for s, i in sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]]
            for q in whole if q % 10 == 0}
    assert got == want


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert nearest(frame, frame.where("vec_id = 0"), k=5).collect() == [(0, 1, 1, 131072)]
    assert nearest(frame.limit(0), frame.limit(0), k=5).collect() == []
