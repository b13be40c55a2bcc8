"""Word-level substring deduplication using Rabin-Karp hashes of sliding windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.llm.arrays import (
    flatten_spans,
    list_parent_indices,
    merge_ranges,
    build_span_lists,
    build_struct_array,
)
from tradebars.llm.expressions import SPANS_TYPE, segments_outside_spans
from tradebars.llm.frames import materialize, unpack_row
from tradebars.llm.hashing import MIX_MULTIPLIER_2, mix64, rabin_karp
from tradebars.llm.recurrence import DOCUMENT, Corpus, find_repeated_hashes
from tradebars.llm.texts import TextBuffer, map_text_blocks, split_words


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document.
    Words are delimited by ASCII whitespace and compared exactly. All windows are evaluated against
    the original input, and are considered equal when 96 bits from two Rabin-Karp hashes match:
    across 10**13 windows, the probability of any collision is below one in a thousand.

    Returns every row with the duplicate words removed from its text and other whitespace preserved,
    plus ``n_words`` (the original word count) and ``removed_spans`` (the maximal removed intervals
    of word positions). Input columns with those two names are replaced.

    Null, empty and short texts are left unchanged. Ids must be integers, and nulls sort last. Rows
    with the same id and text count as one document and all receive the same result; different texts
    that share an id are separate documents, ordered by a hash of the text.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    @F.arrow_udf(SPANS_TYPE)
    def merge_windows_udf(starts: pa.Array) -> pa.Array:
        flat_starts = starts.flatten().to_numpy()
        return build_span_lists(
            *merge_ranges(
                list_parent_indices(starts), flat_starts, flat_starts + window
            ),
            len(starts),
        )

    @F.arrow_udf(f"n_words long, byte_spans {SPANS_TYPE}")
    def byte_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return map_text_blocks(_word_spans_to_byte_spans, text, spans)

    corpus = Corpus.of(documents, id_col, text_col)
    extractor = partial(_hash_windows, window=window)
    duplicates_df = find_repeated_hashes(
        corpus, extractor, bytes_per_mark=2, with_first=False
    )
    spans_df = materialize(
        duplicates_df.select(*DOCUMENT, merge_windows_udf("starts").alias("spans"))
    )

    text = F.col("row")[text_col].cast("string")
    return unpack_row(
        corpus.with_spans(spans_df).withColumn(
            "located", byte_spans_udf(text, "spans")
        ),
        {
            text_col: F.when(F.col("spans").isNull(), text).otherwise(
                F.array_join(
                    segments_outside_spans(text, F.col("located.byte_spans")), ""
                )
            ),
            "n_words": F.col("located.n_words"),
            "removed_spans": F.coalesce("spans", F.array().cast(SPANS_TYPE)),
        },
    )


def _hash_windows(texts: TextBuffer, window: int) -> tuple[np.ndarray, ...]:
    words = split_words(texts)
    row_idx, window_starts = words.windows(window)
    word_hashes = words.hashes()
    check = rabin_karp(
        mix64(word_hashes), window_starts, window, MIX_MULTIPLIER_2
    ).astype(np.uint32)
    return (
        row_idx,
        window_starts - words.bounds[row_idx],
        rabin_karp(word_hashes, window_starts, window),
        check,
    )


def _word_spans_to_byte_spans(texts: TextBuffer, word_spans: pa.Array) -> pa.Array:
    """Convert word spans to byte spans, including each span's trailing whitespace."""
    words = split_words(texts)
    row_idx, start_word, end_word = flatten_spans(word_spans)
    word_offsets = np.append(words.starts, len(texts.data))
    start_byte = word_offsets[words.bounds[row_idx] + start_word]
    end_byte = np.minimum(
        word_offsets[words.bounds[row_idx] + end_word], texts.bounds[row_idx + 1]
    )
    row_offset = texts.bounds[row_idx]
    return build_struct_array(
        n_words=words.counts,
        byte_spans=build_span_lists(
            row_idx, start_byte - row_offset, end_byte - row_offset, texts.rows
        ),
    )
