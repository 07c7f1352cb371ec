"""Finds copies of test items in training texts, edited and paraphrased ones included.

Short word n-grams of the test items are seeds. A seed that a training text shares says where a copy could lie. At every
such place, Smith-Waterman alignment of the item's words with the surrounding words gives the share of the item that the
text repeats in order. Places that share too few words with the item for the least score are left out before, so common
phrases cost little. How often a seed occurs elsewhere does not matter: a copy is found whatever other copies exist.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from switchboard.llm.batches import Texts, map_texts
from switchboard.llm.words import ngram_hashes, split_words

SEED_WORDS = 3
ITEM_BLOCK = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
BATCH = 256
PLACES = 1 << 14


class TestItems:
    """Word hashes of a block of test items and the places of their seeds."""

    def __init__(self, rows: list[tuple]):
        texts = Texts(pa.array([text for _, text in rows], pa.string()))
        words = split_words(texts, lower=True)
        self.ids = [name for name, _ in rows]
        self.edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
        self.words = words.hash
        at, seeds = ngram_hashes(words, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], words.text[at][order], (at - self.edges[words.text[at]])[order]
        self.bits = max(10, (64 * len(seeds)).bit_length())
        self.known = np.zeros(1 << self.bits, dtype=bool)
        self.known[seeds >> np.uint64(64 - self.bits)] = True

    def places(self, texts: Texts) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(text, item, first word, words) of every stretch of a text that shares seeds with an item."""
        words = split_words(texts, lower=True)
        at, grams = ngram_hashes(words, SEED_WORDS)
        near = self.known[grams >> np.uint64(64 - self.bits)]
        at, grams = at[near], grams[near]
        low, high = np.searchsorted(self.seeds, grams, "left"), np.searchsorted(self.seeds, grams, "right")
        hit = np.repeat(np.arange(len(at)), high - low)
        if not len(hit):
            return
        which = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]
        item, text = self.item[which], words.text[at[hit]]
        begin = at[hit] - self.place[which]
        order = np.lexsort((begin, item, text))
        item, text, begin = item[order], text[order], begin[order]
        size = np.diff(self.edges)[item]
        new = np.r_[True, (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (begin[1:] - begin[:-1] > size[1:] // 2)]
        starts = np.flatnonzero(new)
        borders = np.searchsorted(words.text, np.arange(len(texts) + 1))
        for s, e in zip(starts, np.r_[starts[1:], len(new)]):
            spare = size[s] // 4 + 2
            first = max(borders[text[s]], begin[s] - spare)
            last = min(borders[text[s] + 1], begin[e - 1] + size[s] + spare)
            yield text[s], item[s], first - borders[text[s]], words.hash[first:last]


def alignment_scores(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Best local alignment of each pair of word sequences, as a share of the first one's full score.

    All pairs advance together, one word of the first sequences per step; the running maximum carries gaps along a row.
    """
    result = np.zeros(len(pairs))
    order = sorted(range(len(pairs)), key=lambda i: (len(pairs[i][0]), len(pairs[i][1])))
    for start in range(0, len(order), BATCH):
        rows = order[start:start + BATCH]
        wide = max(len(pairs[i][1]) for i in rows)
        deep = max(len(pairs[i][0]) for i in rows)
        items, texts = np.zeros((len(rows), deep), np.uint64), np.ones((len(rows), wide), np.uint64)
        for k, i in enumerate(rows):
            items[k, :len(pairs[i][0])], texts[k, :len(pairs[i][1])] = pairs[i]
        slope = -GAP * np.arange(wide + 1)
        score, best = np.zeros((len(rows), wide + 1), np.int64), np.zeros(len(rows), np.int64)
        for j in range(deep):
            step = np.where(texts == items[:, j:j + 1], MATCH, MISMATCH)
            now = np.maximum(score + GAP, 0)
            now[:, 1:] = np.maximum(now[:, 1:], score[:, :-1] + step)
            score = np.maximum.accumulate(now + slope, axis=1) - slope
            best = np.maximum(best, score.max(axis=1))
        result[rows] = best / (MATCH * np.array([len(pairs[i][0]) for i in rows]))
    return result


def may_reach(pairs: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """Whether enough words of each first sequence occur in the second one for an alignment score of at least least.

    Every word of an item can match once at most, so no place that could reach the score is left out.
    """
    sizes, lengths = (np.fromiter((len(pair[k]) for pair in pairs), np.int64, len(pairs)) for k in (0, 1))
    place = np.arange(len(pairs), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    items, texts = (np.concatenate([pair[k] for pair in pairs]) + np.repeat(place, n) for k, n in ((0, sizes), (1, lengths)))
    shared = np.bincount(np.repeat(np.arange(len(pairs)), sizes), np.isin(items, texts), len(pairs))
    return shared / sizes >= least


def contaminated_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", least_score: float = 0.4) -> DataFrame:
    """(id, item, score, first_word, n_words) of every document and test item it repeats, with the best place.

    score is the alignment score over that of a full copy; places under least_score are left out. Test items are taken
    in blocks of ITEM_BLOCK, each against all documents. Items of fewer than SEED_WORDS words, null or empty ones, and
    null or empty documents match nothing. Repeated items and documents are each compared.
    """
    named = items.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    blocks = max(1, -(-named.count() // ITEM_BLOCK))
    kinds = [docs.select(id_col).schema[0].dataType, named.schema["item"].dataType]
    found = None
    for k in range(blocks):
        part = named.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        block = TestItems(sorted(map(tuple, part.collect()), key=str))
        passages = _passages(docs, block, kinds, id_col, text_col, least_score)
        found = passages if found is None else found.union(passages)
    return found


def _passages(docs: DataFrame, items: TestItems, kinds: list[DataType], id_col: str, text_col: str, least: float) -> DataFrame:
    def seek(ids, column):
        found = []
        places = items.places(Texts(column))
        while part := list(itertools.islice(places, PLACES)):
            pairs = [(items.words[items.edges[i]:items.edges[i + 1]], words) for _, i, _, words in part]
            near = np.flatnonzero(may_reach(pairs, least))
            scores = alignment_scores([pairs[k] for k in near])
            for (text, i, first, words), score in zip((part[k] for k in near), scores):
                if score >= least:
                    found.append((text, items.ids[i], score, first, len(words)))
        text, item, score, first, size = zip(*found) if found else ((),) * 5
        return [ids.take(pa.array(text, pa.int64())), pa.array(item, item_type), pa.array(score, pa.float64()),
                pa.array(first, pa.int64()), pa.array(size, pa.int64())]

    item_type = to_arrow_type(kinds[1])
    aligned = map_texts(docs, id_col, text_col, lambda: seek,
                        f"id {kinds[0].simpleString()}, item {kinds[1].simpleString()}, score double, first_word long, n_words long")
    best = F.max(F.struct("score", "first_word", "n_words")).alias("best")
    return aligned.groupBy("id", "item").agg(best).select("id", "item", "best.*")


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat a test item, with the item and how much of it."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_passages(docs, items).withColumnsRenamed({"id": "doc_id", "item": "item_id"})
