"""From raw documents to training sequences, stage by stage.

Every stage takes what the one before it kept, as a table of its own, and its decisions
take effect: rejected documents and near copies go, repeated passages and personal data
leave the texts, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.frames import column
from stationstats.llm.packing import packed_sequences
from stationstats.llm.passages import remove_repeated_passages
from stationstats.llm.privacy import remove_personal_data
from stationstats.llm.quality import judge_quality
from stationstats.llm.queries import WORD_TOKENIZER, harmful_documents, trusted_documents
from stationstats.llm.simhash import simhash_components
from stationstats.llm.tokens import tokenizer_file
from stationstats.session import work_dir


def other_columns(docs: DataFrame) -> dict[str, str]:
    """Names that no stage uses, for the columns beside id and text."""
    return {f"input_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}


def plain(docs: DataFrame) -> DataFrame:
    """``docs`` with its other columns under such names, so that results cannot replace them."""
    others = other_columns(docs)
    return docs.select("doc_id", "text", *(column(c).alias(name) for name, c in others.items()))


def as_documents(out: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result for :func:`plain` documents, with ``n_chars`` as
    long as the texts are now."""
    others = {c: F.col(name) for name, c in other_columns(docs).items()} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        others["n_chars"] = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return out.select(*(others[c].alias(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not.  Repeated rows share
    their verdict."""
    judged = judge_quality(plain(docs), trusted_documents(spark, sf_dir), harmful=harmful_documents(spark, sf_dir))
    return as_documents(judged.where("kept"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.  Rows without an
    id come last, and of rows that repeat an id and its text one stays."""
    name = F.concat(F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~")), F.sha2(F.coalesce("text", F.lit("")), 256))
    named = plain(docs).withColumn("document", name)
    classes = simhash_components(named.select("document", "text"), shingle=4, radius=4, id="document")
    chosen = classes.where("document = component_id").select("document").distinct()
    return as_documents(named.join(chosen, "document", "left_semi").dropDuplicates(["document"]), docs)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share; one that is nothing else ends empty, as
    do null texts.  Repeated rows are copies of each other."""
    return as_documents(remove_repeated_passages(plain(docs), window=35), docs)


def impersonal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind.  Null texts end empty; repeated rows
    stay equal."""
    return as_documents(remove_personal_data(plain(docs)), docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, a row for each piece of a training sequence.  Null and
    empty texts are an end token alone; repeated rows are packed each."""
    return packed_sequences(docs.select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER), end_id=2)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_texts),
    ("personal data", impersonal_texts),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is written and read again."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
