"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import bpe, contamination, mixing, quality_classifier, quality_rules, secret_scan, simhash, token_file, toxicity
from plumbline.llm.labelled import in_fold
from plumbline.llm.license_scan import license_notices
from plumbline.llm.repeated_lines import drop_repeated_lines
from plumbline.llm.storage import run_folder

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mixed_words(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the plain finds and all spans."""
    return secret_scan.secret_spans(table(spark, folder, "documents")).select(
        "doc_id",
        "secrets.n_assign",
        "secrets.n_access",
        "secrets.n_hex",
        F.sha2("secrets.base_spans", 256).alias("base_sha256"),
        "secrets.spans",
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from a token file.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_file.write_token_file(table(spark, folder, "documents"), path, tokenizer)
    return token_file.token_documents(spark, path)


def document_encodings(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode_ids(coded.drop("text"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one label in four is held out for measuring it."""
    held_out = in_fold("doc_id", 4, 2)
    labels = table(spark, folder, "labels").where(~held_out)
    scored = toxicity.toxicity(table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, the most similar first."""
    found = license_notices(table(spark, folder, "documents"))
    ranked = F.sort_array("licenses", asc=False)
    return found.select("doc_id", F.size("licenses").alias("n_notices"), F.get(ranked, 0)["license"].alias("license"), ranked.alias("notices"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document and whether they contaminate it."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "contamination.match_start",
        "contamination.match_words",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier place."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one label in five is held out for measuring it."""
    held_out = in_fold("doc_id", 5, 0)
    labels = table(spark, folder, "labels").where(~held_out)
    scored = quality_classifier.quality_scores(table(spark, folder, "documents"), labels)
    threshold = quality_classifier.THRESHOLD
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "rules.*")
