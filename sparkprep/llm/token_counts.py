"""Count tokens for a unigram tokenizer (Kudo, 2018) without generating the tokens themselves.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass then tracks only the best score and
its piece count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from sparkprep.llm.arrays import segment_sums
from sparkprep.llm.texts import to_string_list, with_text_metrics

WORD_START = "▁"

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their scores. A run of unknown characters is one token, or one per byte with `byte_fallback`."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @staticmethod
    def from_sentencepiece(path: str) -> UnigramVocabulary:
        """Load the normal pieces and scores from a SentencePiece model. Control and byte pieces never match text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return UnigramVocabulary(scores, any(map(model.is_byte, ids)))


class PieceCounter:
    """Token counter that matches the `tokenizers` library's Unigram model with the Metaspace pre-tokenizer.

    Scores accumulate in double precision, starting at 0 for each word. Ties go to the path whose last piece starts
    earliest. A character that is not itself a piece may be treated as unknown, with the minimum score minus 10.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(0.0, *vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.remembered: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count_texts(self, texts: pa.StringArray) -> tuple[np.ndarray]:
        """Count the tokens in each text. A word begins at each space and at the start of a non-empty text."""
        normalized = pc.replace_substring(texts, WORD_START, " ")
        words = pc.split_pattern(
            pc.replace_substring_regex(normalized, "^ ", "", max_replacements=1), " "
        )
        encoded = words.flatten().dictionary_encode()
        get_cached = self.remembered.get
        counts = np.array(
            [
                get_cached(word) or self._count_new(word)
                for word in to_string_list(encoded.dictionary)
            ]
        )
        totals = segment_sums(
            counts[encoded.indices.to_numpy()], words.offsets.to_numpy(), np.int64
        )
        return (np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0),)

    def count_word(self, word: str) -> int:
        """Count the pieces in the best segmentation of `word`.

        The automaton yields matches by end position, longest first, so a tie never replaces the current path.
        """
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            unknown = [
                (end, (0, self.unknown_score))
                for end, char in enumerate(word)
                if char not in self.characters
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])

        # Entry i covers the prefix ending at character i. The extra entry at index -1 is the empty prefix.
        best_scores = [-np.inf] * len(word) + [0.0]
        piece_counts = [0] * len(best_scores)
        ends_unknown = [False] * len(best_scores)
        for end, (length, score) in matches:
            prev = end - (length or 1)
            if (total := best_scores[prev] + score) > best_scores[end]:
                increment = (
                    1
                    if length
                    else (
                        len(word[end].encode())
                        if self.byte_fallback
                        else not ends_unknown[prev]
                    )
                )
                best_scores[end], piece_counts[end], ends_unknown[end] = (
                    total,
                    piece_counts[prev] + increment,
                    not length,
                )
        return piece_counts[-2]

    def _count_new(self, word: str) -> int:
        count = self.count_word(WORD_START + word)
        if (
            len(self.remembered) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self.remembered[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the best segmentation of each row's full, unnormalized `text`.

    Null or empty text has 0 tokens. Duplicate rows are preserved, an existing `n_tokens` column is replaced, and empty
    input produces empty output. Requires no shuffle.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    return with_text_metrics(
        docs, "n_tokens bigint", lambda: PieceCounter(vocabulary).count_texts
    )
