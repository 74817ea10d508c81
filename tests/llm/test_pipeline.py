import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, distinct_documents, run


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_runs_from_documents_to_full_sequences(spark, data_dir, copy):
    out = run(spark, f"{data_dir}/{copy}")
    lengths = [r["n"] for r in out.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert lengths and all(n == 4096 or n < 4096 and n.bit_count() == 1 for n in lengths)


def test_stages_take_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").collect() == []


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (None, text), (7, "another text"), (None, "a third one"), (None, "a third one"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = distinct_documents(spark, docs, "").collect()
    assert sorted(left, key=str) == sorted([(3, text), (7, "another text"), (None, "a third one"), (8, "")], key=str)


def test_input_columns_named_like_results_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(40)
    names = ("document", "n_words", "score", "kept", "spans", "n_removed", "row", "fingerprint", "input_0")
    docs = docs.withColumns({name: F.lit(name) for name in names})
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, f"{data_dir}/sf0.001")
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.select(*names).collect()} == {names}
