"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a word, and a Viterbi pass keeps only the
best score and its token count at each position: no lattice, backpointers or token ids. The counts
match those of the `tokenizers` library's `Unigram` model with its `Metaspace` pre-tokenizer.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from math import inf, log
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from spokewise.llm.batches import make_text_udf
from spokewise.llm.frames import select_id_and_text

# The tokenizer's space replacement, and the unknown token's penalty below the minimum piece score.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_CHARS = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their scores. With `byte_fallback`, unknown text counts as one token per byte."""

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load a vocabulary from a `tokenizers` Unigram file (`.json`) or a SentencePiece model.

        Special and byte tokens never match text, and the file's normalizer is not applied. A
        SentencePiece BPE model stores ranks instead of log probabilities, so its scores are derived
        from Zipf's law. The counts are then exact for the resulting unigram tokenizer, but only
        approximate for the original BPE tokenizer.
        """
        if not path.endswith(".json"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            ids = range(model.get_piece_size())
            special_checks = (
                model.is_control,
                model.is_unknown,
                model.is_byte,
                model.is_unused,
            )
            regular_ids = [
                i for i in ids if not any(check(i) for check in special_checks)
            ]
            scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
            if all(score.is_integer() for score in scores.values()):
                zipf_norm = sum(1 / (i + 1) for i in regular_ids)
                scores = {
                    model.id_to_piece(i): -log((i + 1) * zipf_norm) for i in regular_ids
                }
            return cls(scores, any(map(model.is_byte, ids)))
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, which has no piece scores"
            )
        reserved = {token["content"] for token in config["added_tokens"]}
        reserved.update(f"<0x{byte:02X}>" for byte in range(256))
        scores = {
            piece: score
            for piece_id, (piece, score) in enumerate(model["vocab"])
            if piece_id != model["unk_id"] and piece not in reserved
        }
        return cls(scores, model.get("byte_fallback", False))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` per row, without a shuffle. Null or empty text counts as 0."""
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")
    scores = docs.sparkSession.sparkContext.broadcast(vocabulary.scores)
    byte_fallback = vocabulary.byte_fallback
    count_udf = make_text_udf(
        lambda: _TokenCounter(scores.value, byte_fallback).in_texts, "long"
    )
    return select_id_and_text(docs).select(
        "doc_id", count_udf("text").alias("n_tokens")
    )


class _WordCache(dict):
    """Cache of token counts for short words, cleared when it reaches capacity."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, word: str) -> int:
        n_tokens = self._count(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = n_tokens
        return n_tokens


class _TokenCounter:
    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._in_word = _WordCache(self._in_new_word).__getitem__

    def in_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._in_text(text) for text in texts.to_pylist()], pa.int64())

    def _in_text(self, text: str) -> int:
        words = (
            text.replace(WORD_BOUNDARY_MARKER, " ").removeprefix(" ").split(" ")
            if text
            else ()
        )
        return sum(map(self._in_word, words))

    def _in_new_word(self, word: str) -> int:
        """Count the tokens in an uncached word with a Viterbi pass.

        Matches are ordered by end position, longest first, so ties go to the longer final piece.
        Entry i holds the best path up to and including character i; entry -1 is the empty path.
        """
        word = WORD_BOUNDARY_MARKER + word
        if not self._characters.issuperset(word):
            return self._with_unknown_characters(word)
        best_scores = [-inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        for end, (length, score) in self._automaton.iter(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + 1,
                )
        return token_counts[-2]

    def _with_unknown_characters(self, word: str) -> int:
        """Count the tokens in a word that contains out-of-vocabulary characters.

        A run of unknown characters counts as one token, or as one per byte with byte fallback.
        """
        edges = [(end, False, *match) for end, match in self._automaton.iter(word)]
        unknown_positions = (
            end for end, char in enumerate(word) if char not in self._characters
        )
        edges += [(end, True, 1, self._unknown_score) for end in unknown_positions]
        paths = [(-inf, 0, False)] * len(word) + [(0.0, 0, False)]
        for end, is_unknown, length, score in sorted(edges, key=lambda edge: edge[:2]):
            prev_score, n_tokens, prev_is_unknown = paths[end - length]
            if prev_score + score > paths[end][0]:
                if is_unknown and self._byte_fallback:
                    n_tokens += len(word[end].encode())
                elif not (is_unknown and prev_is_unknown):
                    n_tokens += 1
                paths[end] = (prev_score + score, n_tokens, is_unknown)
        return paths[-2][1]
