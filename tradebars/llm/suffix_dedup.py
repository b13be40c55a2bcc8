"""Byte-level substring deduplication using suffix arrays and longest previous factors (LPF).

A single suffix array would be many times the size of the corpus, so suffixes are partitioned into
shards such that any two with a long common prefix are compared:

1. Each suffix selects an *anchor* (a minimizer) from its first ``min_bytes`` bytes, based only on
   their content. Adjacent suffixes usually share an anchor and are grouped into one *segment*.
2. A segment whose anchor is unique in the corpus cannot match anything and is filtered out.
3. The remaining segments are shuffled by anchor. A suffix array is built for each shard, and its
   longest previous factors give the spans to remove.
4. A skewed anchor with too many segments is salted across several shards. Suffixes with no earlier
   match in such a shard are reshuffled, keyed by their own leading bytes, and compared with those
   from the other shards.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.llm import arrays
from tradebars.llm.expressions import SPANS_TYPE, segments_outside_spans
from tradebars.llm.frames import skew_safe_join, materialize, unpack_row
from tradebars.llm.hashing import GOLDEN_GAMMA, sliding_uint64, hash_ranges
from tradebars.llm.recurrence import DOCUMENT, Corpus, find_repeated_hashes
from tradebars.llm.suffix_array import longest_previous_factors
from tradebars.llm.texts import TextBuffer, blocks, extract_byte_ranges, to_text_buffer

CHUNK_BYTES = 1 << 15
SEGMENTS_PER_SORT = 256
SEGMENTS_PER_COMBINE = 100_000

# Rows with content are segments pending comparison. Rows with null content are spans to remove.
SEGMENTS_SCHEMA = "doc long, variant long, start int, end int, anchor long, shards long, content binary"
POSITION_COLUMNS = [*DOCUMENT, "start"]

# Matches an incomplete UTF-8 sequence left at the start or end of a fragment after span removal.
PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    shard_pieces: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document, so
    the first occurrence is kept. Matches may overlap but never cross document boundaries, and all
    are evaluated against the original input. ``shard_pieces`` limits the size of each suffix array
    and does not affect the result.

    Returns every row with ``n_bytes`` (the original length), ``removed_spans`` (the maximal removed
    byte ranges), ``kept_bytes`` (the exact remaining bytes), and its text set to the remaining bytes
    minus any partially removed characters. Input columns with those names are replaced.

    Null, empty and short texts are left unchanged; a null text has zero bytes. Ids must be integers,
    and nulls sort last. Rows with the same id and text count as one document and all receive the
    same result; different texts that share an id are separate documents, ordered by a hash of the
    text.
    """
    if not 1 <= min_bytes <= CHUNK_BYTES or shard_pieces < 2:
        raise ValueError(
            f"min_bytes must be 1 to {CHUNK_BYTES}, and shard_pieces at least 2"
        )
    corpus = Corpus.of(documents, id_col, text_col)
    spans_df = _find_repeated_spans(corpus, min_bytes, shard_pieces)

    text = F.col("row")[text_col].cast("string")
    is_unchanged = F.col("spans").isNull()
    full_text = F.coalesce(text, F.lit(""))
    fragments = segments_outside_spans(text, F.col("spans"))
    trimmed_fragments = F.transform(fragments, _trim_partial_characters)
    return unpack_row(
        corpus.with_spans(spans_df),
        {
            text_col: F.when(is_unchanged, text).otherwise(
                F.array_join(trimmed_fragments, "")
            ),
            "n_bytes": F.octet_length(full_text).cast("long"),
            "removed_spans": F.coalesce("spans", F.array().cast(SPANS_TYPE)),
            "kept_bytes": F.when(is_unchanged, full_text)
            .otherwise(F.array_join(fragments, ""))
            .cast("binary"),
        },
    )


def _trim_partial_characters(stretch: Column) -> Column:
    """Strip incomplete UTF-8 sequences from both ends of a text fragment.

    Decoding as Latin-1 maps each byte to one character, which lets the regex match raw bytes.
    """
    trimmed = F.regexp_replace(
        F.decode(stretch.cast("binary"), "ISO-8859-1"), PARTIAL_UTF8_PATTERN, ""
    )
    return F.encode(trimmed, "ISO-8859-1").cast("string")


def _find_repeated_spans(
    corpus: Corpus, min_bytes: int, shard_pieces: int
) -> DataFrame:
    """Return the maximal ``spans`` to remove for each document that has any."""
    extractor = partial(_extract_anchor_hashes, min_bytes=min_bytes)
    repeated_anchors_df = materialize(
        find_repeated_hashes(corpus, extractor, max(min_bytes // 8, 1), with_first=True)
    )
    extract_segments = partial(_extract_segments, min_bytes=min_bytes)
    result_dfs = [
        materialize(
            corpus.texts.join(repeated_anchors_df, DOCUMENT).mapInArrow(
                extract_segments, SEGMENTS_SCHEMA
            )
        )
    ]

    is_pending = F.col("anchor").isNotNull()
    segments_df = _with_shard_counts(result_dfs[0].filter(is_pending), shard_pieces)
    find_repeats = partial(
        _find_repeats_in_shards, min_bytes=min_bytes, shard_pieces=shard_pieces
    )
    shard_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*POSITION_COLUMNS), F.col("shards"))
    )
    while not result_dfs[-1].filter(is_pending).isEmpty():
        sharded_df = (
            segments_df.withColumn("shard", shard_key)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        result_dfs.append(
            materialize(sharded_df.mapInArrow(find_repeats, SEGMENTS_SCHEMA))
        )
        segments_df = result_dfs[-1].filter(is_pending)

    merge_spans_udf = F.arrow_udf(arrays.merge_spans, SPANS_TYPE)
    grouped_spans = (
        reduce(DataFrame.union, result_dfs).filter(~is_pending).groupBy(*DOCUMENT)
    )
    spans_df = grouped_spans.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return materialize(spans_df.withColumn("spans", merge_spans_udf("spans")))


def _with_shard_counts(segments_df: DataFrame, shard_pieces: int) -> DataFrame:
    shard_counts_df = segments_df.groupBy("anchor").agg(
        F.ceil(F.count("*") / shard_pieces).alias("shards")
    )
    skewed_anchors_df = materialize(shard_counts_df.filter("shards > 1"))
    joined_df = skew_safe_join(
        segments_df.drop("shards"),
        skewed_anchors_df,
        "anchor",
        F.struct(*POSITION_COLUMNS),
        "left",
    )
    return joined_df.fillna({"shards": 1})


def _find_anchored_segments(
    texts: TextBuffer, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, block-relative byte range and anchor hash of every segment."""
    anchor_bytes = -(-min_bytes // 3)
    anchor_positions = _find_anchor_positions(texts.data, min_bytes, anchor_bytes)
    is_segment_start = arrays.run_start_mask(anchor_positions)
    is_segment_start[texts.bounds[texts.bounds < len(is_segment_start)]] = True
    starts = np.flatnonzero(is_segment_start)
    row_idx = texts.row_at(starts)
    ends = np.minimum(
        np.append(starts, len(is_segment_start))[1:] + min_bytes - 1,
        texts.bounds[row_idx + 1],
    )
    is_valid = ends - starts >= min_bytes
    anchor_starts = anchor_positions[starts[is_valid]].astype(np.int64)
    return (
        row_idx[is_valid],
        starts[is_valid],
        ends[is_valid],
        hash_ranges(texts.data, anchor_starts, anchor_starts + anchor_bytes),
    )


def _find_anchor_positions(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return each suffix's anchor position: the leftmost minimum hash in its first ``min_bytes`` bytes.

    Each key packs a 16-bit hash above a 16-bit position, so a single sliding minimum finds both.
    """
    positions = np.empty(max(len(data) - min_bytes + 1, 0), np.uint32)
    num_candidates = min_bytes - anchor_bytes + 1
    uint64_windows = sliding_uint64(data)
    for chunk_start in range(0, len(positions), CHUNK_BYTES):
        chunk_end = min(chunk_start + CHUNK_BYTES, len(positions))
        prefixes = uint64_windows[
            chunk_start : chunk_end + num_candidates - 1
        ] << 8 * max(8 - anchor_bytes, 0)
        keys = (prefixes * GOLDEN_GAMMA >> 48).astype(np.uint32) << 16
        keys |= np.arange(len(keys), dtype=np.uint32)
        positions[chunk_start:chunk_end] = (
            arrays.sliding_min(keys, num_candidates) & 0xFFFF
        ) + chunk_start
    return positions


def _extract_anchor_hashes(texts: TextBuffer, min_bytes: int) -> tuple[np.ndarray, ...]:
    row_idx, starts, _, anchor_hashes = _find_anchored_segments(texts, min_bytes)
    return (
        row_idx,
        starts - texts.bounds[row_idx],
        anchor_hashes,
        np.zeros(len(row_idx), np.uint32),
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments at each document's ``starts``, deduplicated map-side before the shuffle."""
    buffer = []
    for batch in batches:
        for row_slice, texts in blocks(batch["text"]):
            for segments in _build_segment_batches(batch[row_slice], texts, min_bytes):
                buffer.append(segments)
                if sum(map(len, buffer)) >= SEGMENTS_PER_COMBINE:
                    yield from _deduplicate_segments(pa.concat_batches(buffer))
                    buffer = []
    if buffer:
        yield from _deduplicate_segments(pa.concat_batches(buffer))


def _build_segment_batches(
    batch: pa.RecordBatch, texts: TextBuffer, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    row_idx, block_starts, block_ends, anchor_hashes = _find_anchored_segments(
        texts, min_bytes
    )
    candidate_starts = (
        texts.bounds[arrays.list_parent_indices(batch["starts"])]
        + batch["starts"].flatten().to_numpy()
    )
    selected_idx = np.flatnonzero(np.isin(block_starts, candidate_starts, kind="table"))
    for chunk_start in range(0, len(selected_idx), SEGMENTS_PER_COMBINE // 8):
        idx = selected_idx[chunk_start : chunk_start + SEGMENTS_PER_COMBINE // 8]
        row_offset = texts.bounds[row_idx[idx]]
        content = extract_byte_ranges(texts.data, block_starts[idx], block_ends[idx])
        start = block_starts[idx] - row_offset
        end = block_ends[idx] - row_offset
        yield _rows(
            batch,
            row_idx[idx],
            start,
            end,
            anchor=anchor_hashes[idx].view(np.int64),
            content=content,
        )


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each segment, in corpus order, and the spans of its duplicates.

    A duplicate's previous factors extend to its end, so its suffixes do not need to be sorted.
    """
    sort_keys = [segments[name].to_numpy() for name in POSITION_COLUMNS]
    order = np.lexsort(sort_keys[::-1])
    segments = segments.take(
        order[arrays.run_start_mask(*(column[order] for column in sort_keys))]
    )
    content_ids = segments["content"].dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(segments), bool)
    is_first[np.unique(content_ids, return_index=True)[1]] = True
    dup_idx = np.flatnonzero(~is_first)
    start = segments["start"].to_numpy()
    end = segments["end"].to_numpy()
    return segments.filter(is_first), _merge_segment_spans(
        segments, dup_idx, start[dup_idx], end[dup_idx]
    )


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shard_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's confirmed duplicate spans and the suffixes that need another round."""
    for shard_batch in arrays.rebatch_by_group(batches, "shard", SEGMENTS_PER_SORT):
        segments, duplicate_spans = _deduplicate_segments(shard_batch)
        strings = to_text_buffer(segments["content"])
        segment_idx, offset, lpf = longest_previous_factors(strings, min_bytes)
        start = segments["start"].to_numpy()[segment_idx] + offset
        is_repeated = lpf > 0
        matched_spans = _merge_segment_spans(
            segments,
            segment_idx[is_repeated],
            start[is_repeated],
            (start + lpf)[is_repeated],
        )

        shard_counts = segments["shards"].to_numpy()[segment_idx]
        pending_idx = np.flatnonzero(~is_repeated & (shard_counts > 1))
        segment_idx = segment_idx[pending_idx]
        start = start[pending_idx]
        buffer_offset = strings.bounds[segment_idx] + offset[pending_idx]
        pending_segments = _rows(
            segments,
            segment_idx,
            start,
            start + min_bytes,
            anchor=hash_ranges(
                strings.data, buffer_offset, buffer_offset + min_bytes
            ).view(np.int64),
            shards=-(-shard_counts[pending_idx] // shard_pieces),
            content=extract_byte_ranges(
                strings.data, buffer_offset, buffer_offset + min_bytes
            ),
        )
        yield pa.concat_batches([duplicate_spans, matched_spans, pending_segments])


def _merge_segment_spans(
    segments: pa.RecordBatch,
    segment_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.RecordBatch:
    """Merge the given spans per document. ``segments`` must be sorted in corpus order."""
    doc_start_idx = arrays.run_start_indices(
        arrays.run_start_mask(*(segments[name].to_numpy() for name in DOCUMENT))
    )
    return _rows(segments, *arrays.merge_ranges(doc_start_idx[segment_idx], start, end))


def _rows(
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    **segment_columns,
) -> pa.RecordBatch:
    """Build a ``SEGMENTS_SCHEMA`` batch, taking the document keys from ``source`` at ``row_idx``."""
    columns = {name: source[name].take(row_idx) for name in DOCUMENT}
    columns |= {"start": start.astype(np.int32), "end": end.astype(np.int32)}
    nullable_types = {
        "anchor": pa.int64(),
        "shards": pa.int64(),
        "content": pa.binary(),
    }
    return pa.record_batch(
        columns
        | {
            name: pa.nulls(len(row_idx), dtype)
            for name, dtype in nullable_types.items()
        }
        | segment_columns
    )
