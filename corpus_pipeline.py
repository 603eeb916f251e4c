"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Usage:

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bpe import encode_texts, load_vocabulary
from starwright.llm.mixing import mix_sources
from starwright.llm.pii import fit_detector, redact_documents
from starwright.llm.pii_examples import generate_synthetic_examples
from starwright.llm.quality import filter_by_quality, learn_quality_rules
from starwright.llm.queries import (
    MAX_BIT_DISTANCE,
    MAX_EPOCHS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
)
from starwright.llm.simhash import drop_near_duplicates
from starwright.llm.tables import read_table
from starwright.session import build_session
from starwright.sources.scratch import materialize
from starwright.sources.snapshots import Table
from starwright.sources.storage import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from labelled data."""
    training_dfs = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return filter_by_quality(docs, learn_quality_rules(*training_dfs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_documents(docs, fit_detector(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Up- or downsample whole documents to match the source weights, then shuffle into shards."""
    return mix_sources(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` and hash the decoded text. Null text yields no tokens."""
    vocabulary = load_vocabulary(TOKENIZER_FILE)
    return encode_texts(
        docs, vocabulary, keep=["doc_id", "source"], round_trip=True
    ).select(
        "doc_id",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("source_mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage in ``folder`` and return the outputs by stage name.

    A stage is complete only once all its rows are written. Completed stages are skipped, so a
    failed application resumes when restarted. Use a new folder if the documents or settings
    change. Checkpoints created from a different data directory raise ``ValueError``.
    """
    docs = read_table(spark, data_dir, "documents")
    origin = Folder(spark, data_dir).path
    results = {}
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, data_dir), origin=origin)
        elif (stored_origin := table.snapshot().notes.get("origin")) != origin:
            raise ValueError(f"{folder} holds the results for {stored_origin}")
        docs = results[name] = table.read()
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new shared folder, or that of a run to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in run_with_checkpoints(spark, args.data_dir, args.output_dir).items():
        (path,) = Table(spark, f"{args.output_dir}/{name}").snapshot().folders.values()
        print(name, df.count(), path, sep="\t")


if __name__ == "__main__":
    main()
