"""From raw documents to a tokenised training mix, in five stages.

Each stage works on the table that the one before it wrote and returns the
columns of ``documents``; the last adds token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.language import identify_languages, train_language_model
from beaconlake.llm.mixing import draw_mix
from beaconlake.llm.near_duplicates import without_near_duplicates
from beaconlake.llm.secrets import mask_secrets
from beaconlake.llm.sentencepieces import encode_texts, piece_file
from beaconlake.llm.texts import held_out
from beaconlake.session import table_path, work_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a known language (no letters, or null)."""
    model = train_language_model(docs.where(~held_out()))
    # The given columns wait in one, so that none meets a result of the same name.
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    kept = identify_languages(docs.select("text", given.alias("__given")), model).where("lang_pred <> 'und'")
    return kept.select(*[F.col("text") if c == "text" else F.col("__given")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by 0.8 or more."""
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and random-looking strings; every document stays."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw each source's share of the mix; documents of short sources may stand twice."""
    return draw_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_texts(docs, piece_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", hide_secrets),
    ("source mixing", mix),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
