"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a window of words is the minimum hash of its k-grams (Schleimer, Wilkerson and
Aiken, 2003). Adjacent windows usually share a fingerprint, so few are kept. A window that appears
in both a document and a benchmark item has the same fingerprint in both and cannot be missed.

Document fingerprints are prefiltered against a bitset of the benchmark's fingerprints. Each hit is
expanded to the windows that selected it, and these candidates are joined to the benchmark windows
on fingerprint and phrase. As a result, only candidates are shuffled, the benchmark can be any size,
and hash collisions cause no false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.llm import arrays
from tradebars.llm.expressions import SPANS_TYPE, span
from tradebars.llm.frames import (
    text_digest,
    skew_safe_join,
    quoted_col,
    salted_join,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tradebars.llm.hashing import rabin_karp
from tradebars.llm.texts import (
    ALPHANUMERIC_BYTES,
    TextBuffer,
    WordOffsets,
    map_text_blocks,
    split_words,
)

LOWER_CASE = bytes(range(256)).lower()
FILTER_BITS = 2**26
WINDOWS = "array<struct<fingerprint:long,phrase:binary,start:long,width:long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with a ``benchmark`` item.

    ``benchmark`` has the columns ``item_id`` and ``text``. A non-empty item with fewer than
    ``window`` words is treated as a single window.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``gram`` is the length of the hashed k-grams and does not change the result.

    Returns one row per input row with its ID, ``n_words``, ``hit_spans`` (merged intervals of word
    positions) and the sorted ``item_ids`` that it matches. Other columns are ignored. Null text has
    no words. Each row is matched on its own text, even if its ID is null or duplicated. Items that
    share an ID count as one; an item with a null ID contributes to ``hit_spans`` but is omitted
    from ``item_ids``.
    """
    key = _row_key(id_col, text_col)
    keyed_docs = documents.select(
        quoted_col(id_col).alias("id"), key.alias("key"), text_or_empty(text_col)
    )
    scanned, hits = _find_matching_windows(
        keyed_docs.toDF("id", "key", "text"), benchmark, window, gram
    )
    hits_by_doc = hits.groupBy("key").agg(
        F.collect_set(span(F.col("start"), F.col("start") + F.col("width"))).alias(
            "spans"
        ),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    merged = hits_by_doc.withColumn(
        "spans", F.arrow_udf(arrays.merge_spans, SPANS_TYPE)("spans")
    )
    return scanned.join(merged, "key", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches and return the rest unchanged."""
    keyed_docs = pack_row(
        documents, key=_row_key(id_col, text_col), text=text_or_empty(text_col)
    )
    _, hits = _find_matching_windows(keyed_docs.drop("row"), benchmark, window, gram)
    contaminated_keys = materialize(hits.select("key").distinct())
    return unpack_row(
        skew_safe_join(
            keyed_docs.drop("text"), contaminated_keys, "key", F.col("key"), "left_anti"
        )
    )


def _row_key(id_col: str, text_col: str) -> Column:
    return text_digest(
        F.concat_ws(":", text_or_empty(id_col), F.xxhash64(text_or_empty(text_col)))
    )


def _find_matching_windows(
    keyed_docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Match document windows against the benchmark.

    Returns ``keyed_docs`` with ``n_words`` in place of ``text``, and a DataFrame with one row per
    matching window and benchmark item.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1")

    @F.arrow_udf(WINDOWS)
    def extract_windows(text: pa.Array) -> pa.Array:
        return map_text_blocks(
            partial(_extract_benchmark_windows, window=window, gram=gram), text
        )

    item_windows = benchmark.select(
        "item_id", extract_windows(text_or_empty("text")).alias("windows")
    )
    item_windows = materialize(
        item_windows.select("item_id", F.inline("windows")).drop("start").distinct()
    )
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [window]
    bitset_broadcast = keyed_docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitset(item_windows)
    )

    @F.arrow_udf(f"n_words long, windows {WINDOWS}")
    def probe(text: pa.Array) -> pa.Array:
        return map_text_blocks(
            partial(
                _probe_fingerprints,
                known=bitset_broadcast.value,
                widths=widths,
                gram=gram,
            ),
            text,
        )

    passthrough_cols = keyed_docs.drop("text").columns
    scanned = materialize(
        keyed_docs.withColumn("found", probe("text")).select(
            *passthrough_cols, "found.*"
        )
    )
    join_key = F.struct("fingerprint", "phrase").alias("match")
    candidates = scanned.select("key", F.inline("windows")).select(
        "key", "start", "width", join_key
    )
    hits = salted_join(
        candidates,
        item_windows.select(join_key, "item_id"),
        "match",
        F.struct("key", "start"),
    )
    return scanned.drop("windows"), hits


def _build_fingerprint_bitset(item_windows: DataFrame) -> np.ndarray:
    """Build a bitset of ``FILTER_BITS`` bits, setting one bit for each fingerprint."""
    bit_index = F.col("fingerprint").bitwiseAND(FILTER_BITS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cells = item_windows.groupBy(F.shiftright(bit_index, 6).alias("cell")).agg(
        F.bit_or(bit_mask).alias("flags")
    )
    table = cells.toArrow()
    bitset = np.zeros(FILTER_BITS // 64, np.int64)
    bitset[table["cell"].to_numpy()] = table["flags"].to_numpy()
    return bitset.view(np.uint64)


def _tokenize(texts: TextBuffer) -> WordOffsets:
    return split_words(
        TextBuffer(texts.translated(LOWER_CASE), texts.bounds), ALPHANUMERIC_BYTES
    )


def _winnow(
    token_hashes: np.ndarray, starts: np.ndarray, width: int, gram: int
) -> np.ndarray:
    """Return the fingerprint of the ``width``-word window at each word index in ``starts``."""
    gram = min(gram, width)
    gram_hashes = rabin_karp(
        token_hashes, np.arange(len(token_hashes) - gram + 1), gram
    )
    return arrays.sliding_min(gram_hashes, width - gram + 1)[starts]


def _extract_benchmark_windows(texts: TextBuffer, window: int, gram: int) -> pa.Array:
    words = _tokenize(texts)
    token_hashes = words.hashes()
    item_widths = np.minimum(words.counts, window)
    window_groups = []
    for width in {window, *item_widths[item_widths > 0].tolist()}:
        row_indices, starts = words.windows(width)
        has_width = item_widths[row_indices] == width
        window_groups.append(
            (
                row_indices[has_width],
                starts[has_width],
                _winnow(token_hashes, starts[has_width], width, gram),
                width,
            )
        )
    return _materialize_windows(words, window_groups)


def _probe_fingerprints(
    texts: TextBuffer, known: np.ndarray, widths: list[int], gram: int
) -> pa.Array:
    words = _tokenize(texts)
    token_hashes, window_groups = words.hashes(), []
    for width in widths:
        row_indices, starts = words.windows(width)
        fingerprints = _winnow(token_hashes, starts, width, gram)
        is_run_start = arrays.run_start_mask(fingerprints)
        bit_index = fingerprints[is_run_start] & (64 * len(known) - 1)
        is_hit = (known[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)
        is_candidate = is_hit[np.cumsum(is_run_start) - 1]
        window_groups.append(
            (
                row_indices[is_candidate],
                starts[is_candidate],
                fingerprints[is_candidate],
                width,
            )
        )
    return arrays.build_struct_array(
        n_words=words.counts, windows=_materialize_windows(words, window_groups)
    )


def _materialize_windows(words: WordOffsets, found: list[tuple]) -> pa.Array:
    """Build a list of windows per text from (row indices, starts, fingerprints, width) tuples."""
    row_arrays, start_arrays, fingerprint_arrays, widths = zip(*found)
    order = np.argsort(np.concatenate(row_arrays), kind="stable")
    row_indices, starts, fingerprints = (
        np.concatenate(c)[order] for c in (row_arrays, start_arrays, fingerprint_arrays)
    )
    window_widths = np.repeat(widths, list(map(len, row_arrays)))[order]
    windows = arrays.build_struct_array(
        fingerprint=fingerprints.view(np.int64),
        phrase=words.phrases(starts, window_widths),
        start=starts - words.bounds[row_indices],
        width=window_widths,
    )
    return arrays.build_list_array(row_indices, windows, len(words.counts))
