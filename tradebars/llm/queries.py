"""Queries that run each text operator on a full table and return one summary row per input row.

The digests allow two runs, or two implementations, to be compared without transferring the text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.llm import mixing, pii, warc
from tradebars.llm.decontamination import find_contamination
from tradebars.llm.expressions import total_span_length
from tradebars.llm.frames import text_or_empty
from tradebars.llm.jaccard_join import cluster_near_duplicates
from tradebars.llm.quality import METRIC_COLUMNS, evaluate_quality
from tradebars.llm.substring_dedup import remove_repeated_windows
from tradebars.llm.suffix_dedup import remove_repeated_bytes
from tradebars.llm.tables import (
    fit_ratios_from_labels,
    read,
    assign_round_robin_weights,
)
from tradebars.llm.token_counts import count_tokens
from tradebars.scratch import scratch_folder

VOCABULARY_FILE = "piece_bpe_32k.model"


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize removals per document."""
    return remove_repeated_bytes(_read_texts(spark, folder), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the high-confidence kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.detect_pii(_read_texts(spark, folder)).select(
        "doc_id",
        *[
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document, using the vocabulary in ``TOKENIZER_DIR`` by default."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(_read_texts(spark, folder), model_path).select(
        "doc_id", "n_tokens"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC to the shared scratch folder and return the records read back."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_warc(
        read(spark, folder, "pages"),
        archive_dir,
        warc.ArchiveLayout(min_revisit_bytes=0),
    )
    records_df = warc.read_warc(spark, archive_dir, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return words sampled per document with round-robin source weights 5, 2, 1 and up to 3 epochs."""
    documents = read(spark, folder, "documents")
    config = mixing.MixConfig(budget=1.0, max_epochs=3)
    allocated_df = mixing.allocate_copies(
        documents, assign_round_robin_weights(documents), config
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 over five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, folder))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's ten-word overlaps with the benchmark and the items they match."""
    matches_df = find_contamination(
        _read_texts(spark, folder), read(spark, folder, "benchmark"), window=10
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return matches_df.select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hit_spans")).alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality, using those labelled good and non-toxic as trusted text."""
    texts_df = _read_texts(spark, folder)
    evaluated_df = evaluate_quality(
        texts_df, fit_ratios_from_labels(texts_df, read(spark, folder, "labels"))
    )
    return evaluated_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "score"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and summarize removals per document."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("text"), r"\s(?:\s+|(?<! ))", " ")
    )
    return remove_repeated_windows(_read_texts(spark, folder), window=20).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
