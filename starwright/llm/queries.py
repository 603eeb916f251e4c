"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bpe import encode_texts, load_vocabulary
from starwright.llm.language_model import score_texts, train_language_model
from starwright.llm.mixing import mix_sources
from starwright.llm.neighbours import build_index, nearest_neighbours
from starwright.llm.pii import detect_pii, fit_detector
from starwright.llm.pii_examples import generate_synthetic_examples
from starwright.llm.pii_spans import STRICT_KINDS
from starwright.llm.quality import evaluate_quality, learn_quality_rules
from starwright.llm.simhash import find_near_duplicate_groups
from starwright.llm.tables import in_fold, read_table
from starwright.llm.toxicity import fit_tagger, mark_toxic_tokens, tag_toxicity
from starwright.llm.warc import read_archives, write_archives
from starwright.sources.scratch import get_checkpoint_dir
from starwright.sources.storage import Folder

TOXIC_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = tag_toxicity(docs, fit_tagger(mark_toxic_tokens(docs, labels)))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        _format_spans("spans", "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mixture."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).words_taken()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, text statistics and matching learned rule."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), 20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, plus all of its spans."""
    docs = read_table(spark, data_dir, "documents")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter("certain", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detect_pii(docs, fit_detector(generate_synthetic_examples(spark))).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(_format_spans("certain", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in the checkpoint directory and read back record metadata."""
    archive_dir = Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder(
        "archives"
    )
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    fields = F.col("fields")
    return read_archives(spark, archive_dir).select(
        fields["page-id"].cast("long").alias("page_id"),
        fields["payload-length"].cast("long").alias("payload_bytes"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all but a held-out seventh of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out), order=3)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, load_vocabulary(TOKENIZER_FILE), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans_column: str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = F.transform(
        spans_column, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
