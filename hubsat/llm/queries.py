"""Ready-made corpus jobs over a data folder: each takes (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsat.llm.common import documents
from hubsat.llm.language_id import identify_languages
from hubsat.llm.line_dedup import drop_common_lines
from hubsat.llm.mixture import mix_sources
from hubsat.llm.quality_rules import judge_quality
from hubsat.llm.repeated_passages import drop_repeated_passages
from hubsat.llm.secret_scan import BASE_RULES, scan_secrets
from hubsat.llm.sentencepiece_codec import encode_texts
from hubsat.llm.sharding import place_in_shards
from hubsat.llm.simhash import simhash_groups
from hubsat.llm.surrogates import replace_private_data
from hubsat.llm.vector_search import nearest_neighbours


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = scan_secrets(documents(spark, folder), keep=["doc_id"])
    base = [rule.kind for rule in BASE_RULES]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that ten documents or more share, dropped everywhere: counts and a digest of what is left of each text."""
    left = drop_common_lines(documents(spark, folder).select("doc_id", "text"), min_documents=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a training mix takes of each document and when, sorted by its first use; unused documents come last."""
    mixed = mix_sources(documents(spark, folder))
    return mixed.orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), "doc_id")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 64."""
    shards = [f"shard-{n:02d}" for n in range(64)]
    return place_in_shards(documents(spark, folder).select("doc_id"), shards)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash_groups(documents(spark, folder), words=3, bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, ~held_out, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "far")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repeat counts of every document, and whether it is worth keeping."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(documents(spark, folder), labels, keep=["doc_id"])


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by stand-ins, and how many of each kind it had.

    The session's ``spark.hubsat.surrogateSecret`` keeps stand-ins alike between runs and unknown to others.
    Without one, a new secret is drawn for this run alone.
    """
    secret = spark.conf.get("spark.hubsat.surrogateSecret", None) or secrets.token_hex(32)
    found = replace_private_data(documents(spark, folder), secret, keep=["doc_id"])
    kinds = F.transform("entities", lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"]))
    return found.select("doc_id", "text", F.size("entities").alias("n_entities"), F.array_join(kinds, ",").alias("entities"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(documents(spark, folder), model, keep=["doc_id"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in strings of 100 bytes that occur earlier: how many, in how many parts, and a digest of the rest."""
    left = drop_repeated_passages(documents(spark, folder), length=100, keep=["doc_id"])
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return left.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
