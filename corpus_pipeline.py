"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder with the other tables. Its result is written as Parquet and read again,
so a stage can be repeated on its own and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import mixing, pieces, preference, secrets, simhash
from pedalytics.llm.tables import corpus_table, stored


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return preference.keep_good(docs, corpus_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, width=3, radius=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares, repeating or leaving out documents."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("quality classifier", drop_poor),
    ("near copies", drop_copies),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
