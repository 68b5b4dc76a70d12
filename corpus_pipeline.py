"""A training corpus from raw documents, in stages that each write a table.

Every stage takes all that the one before kept. Toxic, repeated and
contaminated documents go, the rest is mixed by source, and the mix is written
as token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import contamination, mixing, simhash, token_file, toxicity
from plumbline.llm.queries import TOKENIZER, table
from plumbline.llm.storage import run_folder, stored


def kept_rows(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows of ``docs`` that ``keep`` holds for once ``mark`` has added its columns.

    Only ids and texts are marked. The other columns wait in a struct, so they come
    through unchanged even if ``mark`` adds columns of the same names.
    """
    used = [c for c in docs.columns if c in ("doc_id", "text")]
    others = [c for c in docs.columns if c not in used]
    waiting = [F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")] if others else []
    kept = mark(docs.select(*used, *waiting)).where(keep)
    return kept.select(*(F.col(c) if c in used else F.col("other_columns")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    labels = table(spark, sf_dir, "labels")
    return kept_rows(docs, lambda rows: toxicity.toxicity(rows, labels), F.col("score") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    items = table(spark, sf_dir, "benchmark")
    return kept_rows(docs, lambda rows: contamination.find_contamination(rows, items), ~contamination.is_contaminated())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mix, repeated where a source needs it."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token file and lists its documents."""
    path = run_folder(spark, "tokens")
    token_file.write_token_file(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_file.token_documents(spark, path)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token file", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each writes its rows before the next reads them."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
