"""Word shingling, MinHash signatures, and estimated and exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from tradebars.llm.arrays import expand_ranges, run_start_mask, build_struct_array
from tradebars.llm.hashing import mix64, rabin_karp
from tradebars.llm.texts import TextBuffer, WordOffsets, split_words

SIGNATURE_VALUE_BYTES = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and the MinHash LSH search parameters.

    Args:
        threshold: Minimum Jaccard similarity between the shingle sets of two similar texts.
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        bands, band_values: Number of LSH bands and of values per band. A pair is a candidate if
            all values in any band match.
        step: Number of MinHash values compared between pruning checks.
        tolerance: A candidate is pruned once its probability of reaching the threshold falls
            below this value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_values: int = 5
    step: int = 16
    tolerance: float = 1e-10

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError("threshold must be in (0, 1] and tolerance in [0, 1)")
        if min(self.shingle_words, self.bands, self.band_values, self.step) < 1:
            raise ValueError(
                "shingle_words, bands, band_values and step must be at least 1"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def needed_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches in ``num_compared`` values needed to avoid pruning.

        Under a uniform prior, m matches in n give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above t is the probability of at most m successes in n + 1 trials with
        success probability t.
        """
        pmf = self._match_chances(num_compared + 1)[:num_compared]
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    @property
    def miss_probability(self) -> float:
        """Upper bound on the false negative rate for a pair exactly at the threshold.

        A pair is missed if it shares no band or is pruned. Choose settings so that this value,
        multiplied by the expected number of links in the corpus, is well below 1.
        """
        check_sizes = [*range(self.step, self.values, self.step), self.values]
        prune_probability = sum(
            sum(self._match_chances(n)[: self.needed_matches(n)]) for n in check_sizes
        )
        return (1 - self.threshold**self.band_values) ** self.bands + prune_probability

    def _match_chances(self, trials: int) -> list[float]:
        t = self.threshold
        return [
            comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(trials + 1)
        ]


def extract_shingles(
    words: WordOffsets, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and word count of every shingle."""
    counts = words.counts
    row, offset = expand_ranges(np.maximum(counts - width + 1, np.minimum(counts, 1)))
    return row, words.bounds[row] + offset, np.minimum(counts, width)[row]


def sketch(texts: TextBuffer, similarity: SimilarityConfig) -> pa.Array:
    """Compute each text's shingle count (``size``) and ``signature`` of 16-bit MinHash values."""
    words = split_words(texts)
    row, first_word, width = extract_shingles(words, similarity.shingle_words)
    # Force odd hashes: odd multipliers permute them uniformly, while 0 would always be the minimum.
    hashes = rabin_karp(words.hashes(), first_word, width).astype(np.uint32) | 1
    row_starts = np.flatnonzero(run_start_mask(row))
    min_hashes = np.empty((similarity.values, len(row_starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for minima, multiplier in zip(
        min_hashes, mix64(np.arange(similarity.values)).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), row_starts, out=minima
        )
    signatures = np.zeros((texts.rows, similarity.values), np.uint16)
    signatures[row[row_starts]] = mix64(min_hashes.T).astype(np.uint16)
    return build_struct_array(
        size=np.bincount(row, minlength=texts.rows),
        signature=pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        ),
    )


def first_shared_band(
    left: np.ndarray, right: np.ndarray, band_values: int
) -> np.ndarray:
    """Return the index of the first matching band for each pair of signatures, or -1 if none."""
    value_matches = (left == right).reshape(len(left), -1, band_values)
    band_matches = np.logical_and.reduce(
        [value_matches[:, :, i] for i in range(band_values)]
    )
    return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)


def filter_by_signature(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Compare signatures incrementally and return the indices of the pairs that are not pruned."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for offset in range(0, similarity.values, similarity.step):
        values = np.ascontiguousarray(signatures[:, offset : offset + similarity.step])
        matches += (values[left[active]] == values[right[active]]).sum(axis=1)
        keep_mask = matches >= similarity.needed_matches(offset + values.shape[1])
        active = active[keep_mask]
        matches = matches[keep_mask]
    return active


def exact_jaccard(texts: TextBuffer, shingle_words: int) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix for a small batch of texts.

    Every text must contain a word. Shingles are compared by value, so hash collisions cannot
    affect the result.
    """
    words = split_words(texts)
    row, first_word, width = extract_shingles(words, shingle_words)
    word_ids = (
        words.phrases(np.arange(len(words.starts)), 1)
        .dictionary_encode()
        .indices.to_numpy()
    )
    shingle_word_ids = np.full((len(row), shingle_words), -1, np.int32)
    for pos in range(shingle_words):
        shingle_word_ids[pos < width, pos] = word_ids[first_word[pos < width] + pos]
    buffers = [None, pa.py_buffer(shingle_word_ids)]
    keys = pa.Array.from_buffers(pa.binary(4 * shingle_words), len(row), buffers)
    postings = np.sort(
        keys.dictionary_encode().indices.to_numpy().astype(np.int64) * texts.rows + row
    )
    shingle, row = np.divmod(postings[run_start_mask(postings)], texts.rows)
    sizes = np.bincount(row, minlength=texts.rows)

    is_shared = np.bincount(shingle)[shingle] > 1
    column = np.cumsum(run_start_mask(shingle[is_shared])) - 1
    row = row[is_shared]
    intersections = np.zeros((texts.rows, texts.rows))
    chunk_size = 4096
    for start in range(0, column.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_size]))
        incidence = np.zeros((texts.rows, chunk_size), np.float32)
        incidence[row[chunk], column[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
