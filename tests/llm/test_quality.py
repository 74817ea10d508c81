import random
import re

from pyspark.sql import functions as F

from stationstats.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeats = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeats) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeats), failed)


def test_measures_match_brute_force(spark):
    phrase = "un deux trois quatre cinq six sept huit neuf"
    texts = [None, "", "\n \n", "é", f"{phrase} {phrase}", f"{phrase}\n{phrase}\n\n{phrase} # $x", "a b " * 40,
             " ".join(map(str, range(60))) + f" {phrase} x {phrase}", "x\r\nx\r\nx\n \n ", "<p>&amp;</p>\x0bok|" * 9,
             " ".join(map(str, range(40)))]
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    out = judge_quality(docs, docs.where("doc_id > 7"))
    assert out.columns == ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "score", "base_failed", "kept"]
    got = {r["doc_id"]: r for r in out.collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][2:7]) + (got[i]["base_failed"],) == measures(text), i
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert got[10][2:] == got[11][2:]
    assert judge_quality(docs.limit(0), docs.limit(0)).collect() == []
    assert {r["score"] for r in judge_quality(docs, docs.limit(0)).collect()} == {0.0}


def test_held_out_verdicts_follow_the_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    fit = labels.where("hash(doc_id) % 5 <> 0 and quality = 1 and toxic = 0")
    judged = (judge_quality(docs, fit).join(labels.where("hash(doc_id) % 5 = 0"), "doc_id").where("not base_failed")
              .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")))
    kept = {r["quality"]: r["kept"] for r in judged.collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.2


def test_scores_do_not_depend_on_partitions(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    trusted = docs.where("doc_id % 3 = 0")
    one, many = ({tuple(r) for r in judge_quality(docs.repartition(n), trusted).drop("text").collect()} for n in (1, 7))
    assert one == many


def test_held_out_harmful_documents_go_and_clean_ones_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fit = labels.where("hash(doc_id) % 5 <> 0")
    judged = judge_quality(docs.repartition(8), fit.where("quality = 1 and toxic = 0"), harmful=fit.where("toxic = 1"))
    held_out = labels.where("hash(doc_id) % 5 = 0 and quality = 1")
    kept = dict(judged.join(held_out, "doc_id").where("not base_failed").groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] <= 0.2 and kept[0] >= 0.99


def test_words_of_harmful_documents_count_only_together(spark):
    # Texts made up for the test; the marked words stand for abuse.
    rnd = random.Random(3)

    def prose():
        return " ".join(f"w{rnd.randrange(50)}" for _ in range(40))

    texts = [prose() for _ in range(60)] + [f"{prose()} badword {prose()} worseword" for _ in range(12)] + [prose() + " badword", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = judge_quality(docs, docs.where("doc_id < 60"), threshold=-99.0, harmful=docs.where("doc_id between 60 and 68"))
    assert {r["doc_id"] for r in out.where("not kept and not base_failed").collect()} == set(range(60, 72))
    assert judge_quality(docs, docs.limit(0), threshold=-99.0, harmful=docs.limit(0)).where("not kept").count() == 1
