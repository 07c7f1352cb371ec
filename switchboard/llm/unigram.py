"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text; dynamic programming over the text's positions keeps
the best score up to each position and how many pieces it took. Where no piece crosses from a word into the space
behind it, texts are cut there, and every distinct part is counted once per task.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from switchboard.llm.batches import Texts, text_udf
from switchboard.llm.words import mixed, span_hashes

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_PARTS = 600_000


class Vocabulary(NamedTuple):
    """Scores of the pieces; byte_fallback: an unknown character counts as its UTF-8 bytes, else a run of them as one."""

    scores: dict[str, float]
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a sentencepiece model file, without control, byte and unknown pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(map(model.is_byte, ids)))


class PieceCounter:
    """Counts the pieces of the best segmentation.

    Ties go by the tokenizer's rule: positions are visited from left to right and a later start must score higher, so
    the piece that starts first stays. A character that is no piece itself may be taken as unknown, at a score
    UNKNOWN_PENALTY below the lowest piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        if vocabulary.scores:
            self.pieces.make_automaton()
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        known_space = SPACE in self.characters or self.byte_fallback
        self.cuts = known_space and not any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores)
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def count(self, text: str) -> int:
        """Pieces in a text whose spaces are written as the vocabulary writes them."""
        if not self.characters.issuperset(text):
            return self._count_with_unknown(text)
        best, pieces, at = [0.0] * len(text) + [0.0], [0] * len(text) + [0], -1
        for end, (length, score) in self.pieces.iter(text):
            start = end + 1 - length
            score += best[start]
            if end != at:
                at = end
            elif score <= best[end + 1]:
                continue
            best[end + 1] = score
            pieces[end + 1] = pieces[start] + 1
        return pieces[-1]

    def _count_with_unknown(self, text: str) -> int:
        size = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        if len(self.pieces):
            for end, match in self.pieces.iter(text):
                ending[end].append(match)
        best, pieces, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, matches in enumerate(ending, 1):
            top, start = None, 0
            for length, score in matches:
                if top is None or best[end - length] + score > top:
                    top, start = best[end - length] + score, end - length
            if (not matches or matches[-1][0] > 1) and (top is None or best[end - 1] + self.unknown > top):
                top, unknown[end] = best[end - 1] + self.unknown, True
                more = len(text[end - 1].encode()) if self.byte_fallback else int(not unknown[end - 1])
                pieces[end] = pieces[end - 1] + more
            else:
                pieces[end] = pieces[start] + 1
            best[end] = top
        return pieces[size]

    def totals(self, texts: Texts) -> np.ndarray:
        """Pieces of every text, a space put before it as the tokenizer does; empty texts have none."""
        data = texts.data
        begins = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts:
            begins[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        begins[texts.offsets] = True
        start = np.flatnonzero(begins[:-1])
        end = np.r_[start[1:], len(data)][:len(start)]
        leads = np.isin(start, texts.offsets)
        keys = mixed(span_hashes(data, start, end) + leads.astype(np.uint64))
        distinct, first, part = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_PARTS:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        new = first[~np.isin(distinct, self.hashes, kind="sort")]
        raw = data.tobytes()
        counts = [self.count(SPACE * bool(leads[i]) + raw[start[i]:end[i]].decode().replace(" ", SPACE)) for i in new]
        both = np.concatenate([self.hashes, keys[new]])
        order = np.argsort(both)
        self.hashes, self.counts = both[order], np.r_[self.counts, np.array(counts, dtype=np.int64)][order]
        total = np.r_[0, np.cumsum(self.counts[np.searchsorted(self.hashes, distinct)][part])]
        edges = np.searchsorted(start, texts.offsets)
        return total[edges[1:]] - total[edges[:-1]]


def token_counter(vocabulary: Vocabulary) -> Callable:
    """Column function: text to its number of tokens. Null and empty texts have 0."""

    def make():
        counter = PieceCounter(vocabulary)
        return lambda column: pa.array(counter.totals(Texts(column)))

    return text_udf(make, "long")


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Length of every document in unigram tokens."""
    vocabulary = read_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", token_counter(vocabulary)("text").alias("n_tokens"))
