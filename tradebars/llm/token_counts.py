"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces in a text, ordered by end position. The
Viterbi search tracks only the best score and its token count, so no backtracking is needed.
"""

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.llm.frames import text_or_empty

# Both values match SentencePiece: the whitespace marker, and the penalty subtracted from the
# lowest piece score to score an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64


def count_tokens(
    documents: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text's best unigram segmentation.

    ``model_path`` is a SentencePiece model file, read once on the driver and broadcast. It provides
    the normalization rules, pieces and scores. A model trained with another algorithm is still
    segmented as a unigram model, so the counts may differ from that algorithm's.

    No BOS or EOS token is added, and control token strings are treated as plain text. Null or
    empty text has 0 tokens. Duplicate rows are counted independently, and an existing
    ``n_tokens`` column is overwritten.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_broadcast.value
        )
        counter = UnigramCounter.of(processor)
        for batch in batches:
            normalized = (processor.normalize(text.as_py()) for text in batch)
            yield pa.array(map(counter.count, normalized), pa.int64())

    return documents.withColumn(
        "n_tokens", count_tokens_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )


class UnigramCounter(dict):
    """Count tokens in normalized text, caching the count for each word.

    Follows the standard unigram tokenizer rules, with scores summed in double precision:

    - ties between paths are broken in favor of the longest final piece;
    - a character that is not itself a piece can be consumed as unknown, with a penalty;
    - with ``byte_fallback``, an unknown character counts as one token per byte; otherwise,
      consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        super().__init__()
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # If no piece spans a word boundary, each word can be segmented independently.
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        can_split = not spans_words and (byte_fallback or SPACE_MARKER in self.alphabet)
        self.split = re.compile(
            f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
            if can_split
            else "(?s).+"
        ).findall

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> "UnigramCounter":
        ids = list(range(model.get_piece_size()))
        is_byte = model.is_byte(ids)
        special_flags = zip(
            is_byte, model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)
        )
        normal_ids = [i for i, flags in zip(ids, special_flags) if not any(flags)]
        return cls(
            dict(zip(model.id_to_piece(normal_ids), model.get_score(normal_ids))),
            any(is_byte),
        )

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))

    def __missing__(self, word: str) -> int:
        token_count = (
            self._search(word)
            if self.alphabet.issuperset(word)
            else self._search_gaps(word)
        )
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = token_count
        return token_count

    def _search(self, word: str) -> int:
        """Return the token count of the Viterbi path for a word with no unknown characters.

        Matches are ordered by end position, longest first, so replacing a path only on a strictly
        higher score breaks ties in favor of the longest piece.
        """
        best_scores = [0.0] + [float("-inf")] * len(word)
        counts = [0] * len(best_scores)
        for last_index, (length, score) in self.automaton.iter(word):
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        return counts[-1]

    def _search_gaps(self, word: str) -> int:
        """Return the token count of the Viterbi path for a word with unknown characters.

        At each position, vocabulary pieces are tried before the unknown-character fallback.
        """
        best_scores = [0.0] + [float("-inf")] * len(word)
        counts = [0] * len(best_scores)
        matches = self.automaton.iter(word)
        match = next(matches, None)
        last_unknown_end = None
        for end, char in enumerate(word, 1):
            while match and match[0] < end:
                length, score = match[1]
                if best_scores[end - length] + score > best_scores[end]:
                    best_scores[end], counts[end] = (
                        best_scores[end - length] + score,
                        counts[end - length] + 1,
                    )
                match = next(matches, None)
            if (
                char not in self.alphabet
                and best_scores[end - 1] + self.unknown_score > best_scores[end]
            ):
                added_tokens = (
                    len(char.encode())
                    if self.byte_fallback
                    else last_unknown_end != end - 1
                )
                best_scores[end], counts[end] = (
                    best_scores[end - 1] + self.unknown_score,
                    counts[end - 1] + added_tokens,
                )
                last_unknown_end = end
        return counts[-1]
