"""Find the positions in a corpus whose hash also occurs at another position.

There is about one hash per word, which is too many to shuffle as individual rows. Each task
accumulates a batch of hashes, deduplicates it locally, and emits each distinct hash once, packed
into one row per hash bucket. Spark then groups by bucket to find duplicates across batches, and
their positions are shuffled back by document in the same packed format. This limits skew: even a
passage shared by a third of the corpus reaches its bucket only once per batch. The number of
buckets scales with the corpus so that bucket size stays bounded.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.llm.arrays import (
    build_list_array,
    run_start_mask,
    run_start_indices,
    find_duplicate_indices,
)
from tradebars.llm.frames import (
    BROADCAST_ROWS,
    quoted_col,
    get_shuffle_partitions,
    text_or_empty,
    pack_row,
)
from tradebars.llm.hashing import mix64
from tradebars.llm.texts import TextBuffer, blocks

HASHES_PER_PACK = 400_000
HASHES_PER_BUCKET = 2_000_000
LAST_ID = 2**63 - 1

DOCUMENT = ["doc", "variant"]
# A row with null hashes holds the positions of known duplicates and is bucketed by document.
PACKED = "bucket long, marks long, hashes binary, places binary"

# Returns the hash occurrences in a text block: row index, start, 64-bit hash and 32-bit check hash.
HashExtractor = Callable[
    [TextBuffer], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class Corpus:
    """Totally ordered documents with columns ``row``, ``doc``, ``variant`` and ``text``.

    ``doc`` is the id, with nulls ordered last. ``variant`` distinguishes different texts that share
    an id.
    """

    rows: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame, id_col: str, text_col: str) -> "Corpus":
        doc_id = quoted_col(id_col).cast("long")
        text = text_or_empty(text_col)
        total_bytes, has_unique_ids = documents.agg(
            F.sum(F.octet_length(text)), F.count("*") == F.count_distinct(doc_id)
        ).first()
        variant = (
            F.lit(0).cast("long")
            if has_unique_ids
            else F.xxhash64(text, doc_id.isNull())
        )
        packed_df = pack_row(
            documents, doc=F.coalesce(doc_id, F.lit(LAST_ID)), variant=variant
        )
        return cls(
            packed_df.withColumn("text", F.col("row")[text_col].cast("string")),
            total_bytes or 0,
        )

    @property
    def texts(self) -> DataFrame:
        return self.rows.select(*DOCUMENT, "text")

    def with_spans(self, spans_df: DataFrame) -> DataFrame:
        """Left join each ``row`` to its document's ``spans``, broadcasting if the span count is small."""
        (num_spans,) = spans_df.agg(F.sum(F.size("spans"))).first()
        right_df = (
            F.broadcast(spans_df) if (num_spans or 0) <= BROADCAST_ROWS else spans_df
        )
        return self.rows.drop("text").join(right_df, DOCUMENT, "left")


class Occurrences(NamedTuple):
    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Occurrences":
        return self._make(column[indices] for column in self)


def find_repeated_hashes(
    corpus: Corpus, extractor: HashExtractor, bytes_per_mark: int, with_first: bool
) -> DataFrame:
    """Return, per document, the ``starts`` of hashes that also occur at an earlier position.

    ``with_first`` also includes the first occurrence of each repeated hash. Starts are unordered
    and may contain duplicates; documents with no starts are omitted. ``bytes_per_mark`` is the
    minimum expected spacing between hashes and is used to size the buckets.
    """
    estimated_hashes = corpus.text_bytes // bytes_per_mark
    num_doc_buckets = max(
        get_shuffle_partitions(corpus.rows), estimated_hashes // (2 * HASHES_PER_BUCKET)
    )
    num_hash_buckets = 2 * num_doc_buckets

    def bucket_by_document(duplicates: Occurrences) -> pa.RecordBatch:
        duplicates = duplicates.take(np.argsort(duplicates.doc, kind="stable"))
        return _encode_occurrences(
            duplicates,
            mix64(duplicates.doc ^ duplicates.variant) % num_doc_buckets,
            with_hashes=False,
        )

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in _batch_occurrences(batches, extractor):
            reported_idx, redundant_idx = _find_duplicate_occurrences(
                occurrences, with_first
            )
            yield bucket_by_document(occurrences.take(reported_idx))
            distinct = occurrences.take(
                np.delete(np.arange(len(occurrences.key)), redundant_idx)
            )
            yield _encode_occurrences(
                distinct, distinct.key % num_hash_buckets, with_hashes=True
            )

    def find_bucket_duplicates(table: pa.Table) -> pa.Table:
        candidates = _decode_occurrences(table.filter(table["hashes"].is_valid()))
        confirmed = _decode_occurrences(table.filter(table["hashes"].is_null()))
        duplicates = _concat_occurrences(
            [
                candidates.take(_find_duplicate_occurrences(candidates, with_first)[0]),
                confirmed,
            ]
        )
        return pa.Table.from_batches([bucket_by_document(duplicates)])

    def collect_starts(table: pa.Table) -> pa.Table:
        return _group_by_document(_decode_occurrences(table))

    return (
        corpus.texts.mapInArrow(combine_partition, PACKED)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, PACKED)
        .groupBy("bucket")
        .applyInArrow(collect_starts, "doc long, variant long, starts array<int>")
    )


def _batch_occurrences(
    batches: Iterable[pa.RecordBatch], extractor: HashExtractor
) -> Iterator[Occurrences]:
    parts, size = [], 0
    for batch in batches:
        doc = batch["doc"].to_numpy()
        variant = batch["variant"].to_numpy()
        for row_slice, texts in blocks(batch["text"]):
            row_idx, start, key, check = extractor(texts)
            parts.append(
                Occurrences(
                    key,
                    check,
                    doc[row_slice][row_idx],
                    variant[row_slice][row_idx],
                    start,
                )
            )
            size += len(row_idx)
            if size >= HASHES_PER_PACK:
                occurrences = _concat_occurrences(parts)
                parts = []
                size = 0
                yield occurrences
    if size:
        yield _concat_occurrences(parts)


def _concat_occurrences(parts: list[Occurrences]) -> Occurrences:
    empty_columns = [
        np.empty(0, dtype)
        for dtype in (np.uint64, np.uint32, np.int64, np.int64, np.int64)
    ]
    return Occurrences(*map(np.concatenate, zip(empty_columns, *parts)))


def _find_duplicate_occurrences(
    marks: Occurrences, with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the occurrences to report, and of all but the first of each hash."""
    indices = find_duplicate_indices(marks.key)
    indices = indices[np.lexsort(marks.take(indices)[::-1])]
    ordered = marks.take(indices)
    is_first = run_start_mask(ordered.key, ordered.check)
    should_report = run_start_mask(*ordered) & ~is_first
    if with_first:
        should_report[run_start_indices(is_first)[should_report]] = True
    return np.sort(indices[should_report]), indices[~is_first]


def _encode_occurrences(
    marks: Occurrences, bucket: np.ndarray, with_hashes: bool
) -> pa.RecordBatch:
    """Serialize occurrences to one row per bucket, storing positions as byte planes to compress well."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = np.append(np.flatnonzero(run_start_mask(bucket[order])), len(order))
    hashes, positions = [], []
    for bucket_start, bucket_end in pairwise(bounds):
        key, check, doc, variant, start = marks.take(order[bucket_start:bucket_end])
        position_fields = np.column_stack((np.diff(doc, prepend=0), variant, start))
        positions.append(
            pa.compress(
                position_fields.view(np.uint8).T.tobytes(), "zstd", asbytes=True
            )
        )
        hashes.append(key.tobytes() + check.tobytes() if with_hashes else None)
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int64),
            "marks": np.diff(bounds),
            "hashes": pa.array(hashes, pa.binary()),
            "places": pa.array(positions, pa.binary()),
        }
    )


def _decode_occurrences(table: pa.Table) -> Occurrences:
    parts = []
    for n, hashes, positions in zip(
        *table.select(["marks", "hashes", "places"]).to_pydict().values()
    ):
        hashes = hashes or bytes(12 * n)
        byte_planes = np.frombuffer(
            pa.decompress(positions, 24 * n, "zstd"), np.uint8
        ).reshape(24, n)
        doc_deltas, variant, start = byte_planes.T.copy().view(np.int64).T
        key = np.frombuffer(hashes, np.uint64, n)
        check = np.frombuffer(hashes, np.uint32, n, 8 * n)
        parts.append(Occurrences(key, check, np.cumsum(doc_deltas), variant, start))
    return _concat_occurrences(parts)


def _group_by_document(marks: Occurrences) -> pa.Table:
    marks = marks.take(np.lexsort((marks.variant, marks.doc)))
    is_doc_start = run_start_mask(marks.doc, marks.variant)
    starts = build_list_array(
        np.cumsum(is_doc_start) - 1,
        pa.array(marks.start, pa.int32()),
        int(is_doc_start.sum()),
    )
    return pa.table(
        {
            "doc": marks.doc[is_doc_start],
            "variant": marks.variant[is_doc_start],
            "starts": starts,
        }
    )
