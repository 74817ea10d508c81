"""The operators applied to whole tables with production settings.

Each function reads its tables under ``root`` and returns one row per document, page,
piece or hit, with digests of the long results so that they can be compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions.plan import compute_once
from stationstats.llm.bpe import with_byte_tokens
from stationstats.llm.centroids import cluster_vectors
from stationstats.llm.codes import compress_vectors
from stationstats.llm.contamination import find_items
from stationstats.llm.licences import find_licences
from stationstats.llm.packing import packed_sequences
from stationstats.llm.passages import remove_repeated_passages
from stationstats.llm.privacy import KINDS, remove_personal_data
from stationstats.llm.quality import judge_quality
from stationstats.llm.search import nearest
from stationstats.llm.simhash import simhash_components
from stationstats.llm.token_files import read_token_files, write_token_files
from stationstats.llm.tokens import tokenizer_file
from stationstats.llm.urls import judge_urls, url_parts
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.session import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Share of a document's words that a page showing it holds at least.
SHOWN = 0.8
# Ids of shown documents that may be broadcast; beyond it the join shuffles.
MAX_BROADCAST_IDS = 5_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled good and not toxic."""
    return table(spark, root, "labels").where("quality = 1 and toxic = 0")


def harmful_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled toxic."""
    return table(spark, root, "labels").where("toxic = 1")


def single_spaced(text: str) -> Column:
    """The words of a text joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def page_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``id`` of each page that shows a labelled document, and whether that is ``good``.

    The last number in a url's path names the document; the page must also hold most of
    the document's words.
    """
    def with_words(rows: DataFrame, text: Column, name: str) -> DataFrame:
        words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return compute_once(rows, {name: F.array_distinct(F.transform(words, lambda w: F.hash(w)))})

    number = F.regexp_extract(url_parts(F.col("url"))[1], r"([0-9]+)[^0-9]*$", 1).try_cast("long")
    # Words take much room, so only those of documents that a page names are looked for and moved.
    named = pages.select(number.alias("doc_id")).where("doc_id is not null").distinct()
    documents = documents.join(broadcast_if_bounded(named, MAX_BROADCAST_IDS), "doc_id", "left_semi")
    shown = with_words(pages.withColumn("doc_id", number), F.regexp_replace("html", "<[^>]*+>", " "), "page").select("page_id", "doc_id", "page")
    known = labels.select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good")).join(
        with_words(documents, F.col("text"), "document").select("doc_id", "document"), "doc_id")
    held = F.size(F.array_intersect("document", "page"))
    return shown.join(known, "doc_id").where((held > 0) & (held >= SHOWN * F.size("document"))).select(F.col("page_id").alias("id"), "good")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the template of its path."""
    pages = table(spark, root, "pages")
    labels = page_labels(pages, table(spark, root, "documents"), table(spark, root, "labels"))
    return judge_urls(pages.select("page_id", "url"), labels, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of 35 words found elsewhere too."""
    out = remove_repeated_passages(table(spark, root, "documents"), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(single_spaced("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document: 4-word shingles, at most 4 differing bits."""
    out = simhash_components(table(spark, root, "documents"), shingle=4, radius=4)
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether it is good enough to train on."""
    documents, harmful = table(spark, root, "documents"), harmful_documents(spark, root)
    return judge_quality(documents, trusted_documents(spark, root), harmful=harmful).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    out = find_licences(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    phrases = F.filter("licences", lambda m: m["is_phrase"])
    starts = F.transform(phrases, lambda m: m["first_word"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")

    return out.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row a piece."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return packed_sequences(docs, tokenizer_file(WORD_TOKENIZER), end_id=2).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def byte_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each text encoded to byte-level tokens and decoded again."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_byte_tokens(docs, tokenizer_file(BYTE_TOKENIZER), decoded=True).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files and read back: each one's place and a checksum of its ids."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=1)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["tokens"]
            raw, ends = np.ascontiguousarray(ids.values, "<u4"), ids.offsets.to_numpy()
            yield pa.record_batch({"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"],
                                   "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())})

    return read_token_files(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: how much of each kind, and where."""
    out = remove_personal_data(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = F.filter("spans", lambda s: s["kind"] != KINDS.index("term"))
    return out.select("doc_id", *map(count, KINDS[:-1]), F.sha2(joined(found).cast("binary"), 256).alias("base_sha256"),
                      joined(F.col("spans")).alias("spans"))


def digest(numbers: np.ndarray) -> str:
    """SHA-256 of integers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each vector, of 16, and how close clusters are."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    clustered, centroids = cluster_vectors(vectors, k=16, rounds=3, scale=64.0, width=64)
    clustered = clustered.checkpoint()
    inertia = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    digests = spark.createDataFrame([(i, digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    # One row a cluster.
    return clustered.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are taken from benchmark items, and from which."""
    out, sets = find_items(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    named = sets.select("found", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
    out = out.join(broadcast_if_bounded(named), "found", "left")
    return out.select("doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
                      F.coalesce("items_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each vector as four bytes, and what is lost by it, also summed over equal labels."""
    coded, books = compress_vectors(table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    coded = coded.checkpoint()
    labels = broadcast_if_bounded(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
