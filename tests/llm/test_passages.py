import random
import re
from collections import Counter

import pytest

from stationstats.llm.passages import COVER, PERIOD, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(texts, window):
    """Brute force: compare every window with every other."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("window", [21, 35])
def test_matches_brute_force(spark, window):
    rnd = random.Random(window)

    def word():
        return rnd.choice(["né", "a", "word", "tail,", "ö"]) + str(rnd.randrange(60))

    passages = [[word() for _ in range(n)] for n in (window - 1, window, window + 1, 80)]
    texts = [None, "", " \t\n", "one", " ".join(["same"] * 90)]
    for _ in range(60):
        parts = [[word() for _ in range(rnd.randrange(50))] for _ in range(3)]
        parts.insert(1, rnd.choice(passages)[rnd.randrange(3):])
        texts.append(rnd.choice([" ", "\n", "  \t"]).join(w for p in parts for w in p))
    texts += texts[-2:]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    out = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, chunk string, n_words int"), window=window)
    got = {r["doc_id"]: r for r in out.collect()}
    assert out.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]
    for i, (text, kept) in enumerate(zip(texts, kept_words(texts, window), strict=True)):
        assert WORD.findall(got[i]["text"]) == kept, i
        assert got[i]["n_words"] == len(WORD.findall(text or ""))
        assert got[i]["n_removed"] == got[i]["n_words"] - len(kept)


def test_untouched_text_keeps_its_layout_and_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(1, "a  b\n\nc "), (2, None)], "doc_id long, text string")
    assert sorted(remove_repeated_passages(docs).collect()) == [(1, "a  b\n\nc ", 3, 0), (2, "", 0, 0)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_passages_that_differ_in_one_patterned_word_stay(spark):
    # Polynomial hashes modulo 2**64 of these two words are equal for any base.
    bits = [i.bit_count() % 2 for i in range(2048)]
    texts = [" ".join([f"w{i}" for i in range(34)] + ["".join(letters[b] for b in bits)]) for letters in ("ab", "ba")]
    out = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["n_removed"] for r in out.collect()] == [0, 0]
