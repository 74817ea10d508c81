"""Token files in ORC, sorted by document.

Ids lie in an integer list column, which ORC run-length encodes; each stripe has an index
of its rows and a Bloom filter of document ids.  Readers take stripes in parallel and skip
those that cannot hold a document.  Files follow each other in the order of document ids,
and every row has its place within its file, so a document's place among all tokens needs
only the sums of the files before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from stationstats.llm.frames import column
from stationstats.llm.tokens import document_ids, word_ids
from stationstats.llm.words import word_blocks

# Text encoded at a time: larger blocks repeat more of their words.
ENCODED_BYTES = 2 << 20
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.stripe.size": str(64 << 20),
               "compression": "zstd"}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every document, ``end_id`` after each, to ``path`` in order of ``id``.

    Null and empty texts are written as ``end_id`` alone; rows with a null id come first;
    rows with equal ids stand side by side in any order; an empty table makes an empty
    folder with a schema.  Other columns are not written.
    """
    rows = docs.select(column(id).alias("doc_id"), column(text).alias("text"))
    schema = StructType([StructField("file_no", IntegerType()), rows.schema["doc_id"], StructField("file_start", LongType()),
                         StructField("n_tokens", LongType()), StructField("tokens", ArrayType(IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, start = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for words in word_blocks(batch["text"], ENCODED_BYTES):
                ids, bounds = document_ids(words, known, end_id)
                yield pa.record_batch({
                    "file_no": pa.array(np.full(len(words.texts), number, np.int32)), "doc_id": batch["doc_id"].slice(at, len(words.texts)),
                    "file_start": start + bounds[:-1], "n_tokens": np.diff(bounds),
                    "tokens": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))})
                start += len(ids)
                at += len(words.texts)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``."""
    files = spark.read.orc(path)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    # One row a file, a few bytes each, so it may stand in one place and be broadcast.
    before = sizes.select("file_no", F.coalesce(F.sum("size").over(
        Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "file_no").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "tokens")
