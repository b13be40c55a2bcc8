"""Document quality filtering based on heuristic rules and similarity to trusted text.

Unigrams and bigrams are hashed into a fixed number of features. Two multinomial distributions are
fitted over them, one on trusted text and one on the whole raw corpus, and a document's score is the
mean log ratio of its features (following Xie et al., 2023, "Data Selection for Language Models via
Importance Resampling"). Neither fitting nor scoring shuffles any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.llm.arrays import (
    merge_ranges,
    build_struct_array,
    find_duplicate_indices,
)
from tradebars.llm.frames import text_or_empty, unpack_row, pack_row
from tradebars.llm.hashing import mix64, rabin_karp
from tradebars.llm.texts import (
    TOKEN_BYTE_CLASSES,
    TextBuffer,
    WordOffsets,
    blocks,
    map_text_blocks,
    split_words,
)

SYMBOL_BYTES = bytes(b in b"#*$%&|<>" for b in range(256))
CONTINUATION_BYTES = bytes(b >> 6 == 0b10 for b in range(256))
NON_NEWLINE_BYTES = bytes(b != ord("\n") for b in range(256))
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_score`` is in nats per feature. Text similar to the trusted text scores about 0 or
    slightly higher. The default rejects a document whose typical feature is over 1.4 times as
    likely in the raw corpus as in trusted text.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.35


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    num_features: int = 2**16,
    smoothing: float = 4.0,
    text_col: str = "text",
) -> np.ndarray:
    """Return each hashed feature's log probability ratio of ``trusted_df`` to ``raw_df``.

    All rows of both inputs are counted, including duplicates. Raw counts are scaled to the trusted
    total before ``smoothing`` is added to both, so a feature too rare to be expected in the trusted
    text has little effect on the score. If either input has no tokens, every log ratio is 0.
    """
    trusted_counts = _count_features(trusted_df, num_features, text_col)
    raw_counts = _count_features(raw_df, num_features, text_col)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(num_features)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def evaluate_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, replacing columns of the same names.

    - ``n_words``: number of words, delimited by ASCII whitespace.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a window that occurs more than once in the text.
    - ``base_failed``: true if the text has too few words or too many repeated words.
    - ``score``: mean of ``log_ratios`` over the text's features.
    - ``kept``: true if no base rule failed and the score is at least ``rules.min_score``.

    The result depends only on the text, so duplicate rows and ties are treated consistently. A null
    or empty text gets 0 for every metric and for its score, and fails the minimum length rule.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf(
        ", ".join(f"{name} long" for name in METRIC_COLUMNS) + ", score double"
    )
    def metrics_udf(text: pa.Array) -> pa.Array:
        return map_text_blocks(
            partial(
                _compute_metrics,
                ratios=broadcast_ratios.value,
                window=rules.repeat_window,
            ),
            text,
        )

    # Mark the UDF nondeterministic so that a downstream filter on its result does not run it twice.
    metrics_df = pack_row(
        documents, found=metrics_udf.asNondeterministic()(text_or_empty(text_col))
    )
    metrics = F.col("found")
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    result_columns = {
        "base_failed": base_failed,
        "score": metrics["score"],
        "kept": ~base_failed & (metrics["score"] >= rules.min_score),
    }
    return unpack_row(
        metrics_df, {name: metrics[name] for name in METRIC_COLUMNS} | result_columns
    )


def drop_low_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    evaluated_df = evaluate_quality(
        pack_row(documents, text=text_or_empty(text_col)), log_ratios, rules
    )
    return unpack_row(evaluated_df.filter("kept"))


def _count_features(
    documents: DataFrame, num_features: int, text_col: str
) -> np.ndarray:
    """Count features per partition, sum them in Spark and collect ``num_features`` totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features, np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                counts += np.bincount(
                    _extract_features(texts, num_features)[1], minlength=num_features
                )
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch({"feature": feature_ids, "n": counts[feature_ids]})

    texts_df = documents.select(text_or_empty(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_partition, "feature long, n long")
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), num_features
    )


def _extract_features(
    texts: TextBuffer, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature id of every unigram and bigram.

    A run of punctuation also counts as a token. All bigrams of two identical tokens map to the same
    feature, so consecutive repetition is detected regardless of the word.
    """
    tokens = split_words(texts, TOKEN_BYTE_CLASSES)
    hashes = tokens.hashes()
    bigram_row_idx, starts = tokens.windows(2)
    row_idx = np.concatenate(
        (np.repeat(np.arange(texts.rows), tokens.counts), bigram_row_idx)
    )
    bigram_hashes = np.where(
        hashes[starts] == hashes[starts + 1], 0, rabin_karp(hashes, starts, 2)
    )
    return row_idx, (np.concatenate((hashes, bigram_hashes)) % num_features).astype(
        np.int64
    )


def _compute_metrics(texts: TextBuffer, ratios: np.ndarray, window: int) -> pa.Array:
    words = split_words(texts)
    word_row_idx = np.repeat(np.arange(texts.rows), words.counts)
    word_bytes = _sum_by_row(texts, word_row_idx, words.ends - words.starts)
    row_idx, feature_ids = _extract_features(texts, len(ratios))
    return build_struct_array(
        n_words=words.counts,
        word_chars=word_bytes - _count_bytes(texts, CONTINUATION_BYTES),
        n_symbols=_count_bytes(texts, SYMBOL_BYTES),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=_count_repeated_words(texts, words, window),
        score=np.bincount(row_idx, ratios[feature_ids], texts.rows)
        / np.maximum(_sum_by_row(texts, row_idx), 1),
    )


def _sum_by_row(
    texts: TextBuffer, row_idx: np.ndarray, values: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(row_idx, values, texts.rows).astype(np.int64)


def _count_bytes(texts: TextBuffer, lookup_table: bytes) -> np.ndarray:
    return np.diff(
        np.searchsorted(
            np.flatnonzero(texts.translated(lookup_table) != 0), texts.bounds
        )
    )


def _count_duplicate_lines(texts: TextBuffer, words: WordOffsets) -> np.ndarray:
    lines = split_words(texts, NON_NEWLINE_BYTES)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    row_idx = texts.row_at(lines.starts[has_words])
    _, first_idx = np.unique(
        lines.hashes()[has_words] + mix64(row_idx), return_index=True
    )
    return _sum_by_row(texts, row_idx) - _sum_by_row(texts, row_idx[first_idx])


def _count_repeated_words(
    texts: TextBuffer, words: WordOffsets, window: int
) -> np.ndarray:
    row_idx, window_starts = words.windows(window)
    dup_idx = find_duplicate_indices(
        rabin_karp(words.hashes(), window_starts, window) + mix64(row_idx)
    )
    row_idx, start, end = merge_ranges(
        row_idx[dup_idx], window_starts[dup_idx], window_starts[dup_idx] + window
    )
    return _sum_by_row(texts, row_idx, end - start)
