"""Helpers for reading corpus tables and taking bounded samples of their labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.inputs import table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in ``fold``. A null ``doc_id`` gives false.

    A row's fold is the CRC-32 of its ``doc_id`` as a string, modulo ``num_folds``.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows even if ``doc_id`` is null or duplicated.

    The key is cast to the type it has after a Parquet round trip. Otherwise a join would add its
    own cast and trigger another shuffle.
    """
    return F.struct("doc_id", F.xxhash64(*content_cols)).cast(
        "struct<doc_id: long, content: long>"
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Nulls are dropped; conflicts resolve to true."""
    valid_labels = labels.select(
        "doc_id", F.col(column).cast("boolean").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Take a deterministic, uniform sample of at most ``size`` rows by hashing ``key``."""
    return df.orderBy(F.xxhash64(key), key).limit(size)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document ``text`` onto a ``hash_sample`` of labels, dropping unmatched rows.

    The sample size bounds both the broadcast and the result, since a duplicated id keeps only its
    lexicographically greatest text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(sample), "doc_id")
    return labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
