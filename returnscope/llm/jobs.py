"""One function of ``(spark, folder)`` per operator: it applies the operator
to a whole table of the folder (``<table>.parquet``) and returns one row per
document, piece or hit, with checksums in place of long texts and id lists."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm import byte_bpe, centroid_clusters, jaccard_join, language_id, licenses
from returnscope.llm import packing, pseudonyms, quality_classifier, quality_rules, substring_dedup
from returnscope.llm import vector_search, whitening, window_packing
from returnscope.llm.integer_vectors import on_grid
from returnscope.llm.stored import stored

PSEUDONYM_KEY = "spark.returnscope.pseudonymSecret"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session setting ``spark.returnscope.pseudonymSecret``; when
    it is unset, a new one, which links equal values within this run only."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), pseudonym_key(spark)).select(
        "doc_id", "text")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, label``: 1 for texts of good quality. A fifth of the ids is
    held out, so that accuracy can be measured on them."""
    return (_table(spark, folder, "labels").where(~_held_out(5, 0))
            .select("doc_id", F.col("quality").alias("label")))


def _held_out(parts: int, part: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document by the learned classifier."""
    docs = _table(spark, folder, "documents")
    weights = quality_classifier.train(docs, quality_labels(spark, folder))
    return quality_classifier.score(docs, weights).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; trusted are
    the documents labelled as good and not toxic."""
    trusted = _table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return quality_rules.judge(_table(spark, folder, "documents"), trusted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~_held_out(4, 2)))
    return language_id.predict(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence found in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def low_padding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into windows of 1024 tokens with hardly any padding."""
    return window_packing.pack_documents(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's up to 32 leading whitened components, a row per component."""
    rows = on_grid(_table(spark, folder, "embeddings"), scale=64, shift=1_000_000)
    white, model, error = whitening.whiten(rows)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with the inertia of the
    cluster and of all, and a checksum of the cluster's centroid."""
    rows = on_grid(_table(spark, folder, "embeddings"), scale=1024, length=64)
    found, centroids = centroid_clusters.cluster_vectors(rows)
    found = stored(found)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()),
          hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())
         for number, own in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
