"""Document quality from statistics of the text, scored by histogram gradient-boosted trees.

Training bins every statistic once and grows trees level by level from gradient histograms. Trees are complete binary
trees flattened into arrays, so scoring walks all trees for all documents with one vectorised step per level.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.batches import Texts, map_texts, text_udf
from switchboard.llm.words import mixed, ngram_hashes, per_text, split_words

# Groups of characters whose share in a text is a statistic.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@\\^_`{}~", b"|", b"!?", b".,;:", b"\n")
STATISTICS = 6 + len(GROUPS)
PRIOR = 0.5


class BoostedTrees(NamedTuple):
    """Complete trees of one depth: per tree and inner node a statistic and a bound, per leaf a log-odds step."""

    base: float
    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray


def text_statistics(texts: Texts) -> np.ndarray:
    """One row of statistics per text: sizes, word length, variety, repeated passages, shares of character groups."""
    words = split_words(texts)
    count, size = per_text(words, texts), np.diff(texts.offsets)
    some, length = np.maximum(count, 1), np.maximum(size, 1)
    keyed = mixed(words.hash + mixed(words.text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed)
    again = np.zeros(len(keyed), dtype=bool)
    again[order[1:]] = keyed[order][1:] == keyed[order][:-1]
    at, grams = ngram_hashes(words, 4)
    grams = mixed(grams + mixed(words.text[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(grams)
    copied = np.zeros(len(words.hash), dtype=bool)
    copied[at[order[1:]]] = grams[order][1:] == grams[order][:-1]
    columns = [np.log1p(count), np.log1p(size), per_text(words, texts, words.end - words.start) / some,
               per_text(words, texts, again) / some, per_text(words, texts, copied) / some,
               texts.sums(texts.data >= 128) / length]
    for group in GROUPS:
        member = np.isin(np.arange(256), np.frombuffer(group, np.uint8))
        columns.append(texts.sums(member[texts.data]) / length)
    return np.stack(columns, axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              penalty: float = 1.0) -> BoostedTrees:
    """Boost complete trees on the logistic loss; a node without a useful split sends all rows left."""
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else PRIOR
    base = float(np.log(share / (1 - share)))
    inner, features = 2**depth - 1, x.shape[1]
    feature, bound = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, 2**depth))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature, bound, leaf)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    score = np.full(len(y), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve, node = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64)
        for level in range(depth):
            nodes = 2**level
            cell = ((node[:, None] * features + np.arange(features)) * bins + binned).ravel()
            shape = (nodes, features, bins)
            g = np.bincount(cell, np.repeat(slope, features), nodes * features * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curve, features), nodes * features * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain = gain.reshape(nodes, -1)
            best = gain.argmax(axis=1)
            for i in np.flatnonzero(gain.max(axis=1) > 1e-6):
                f, b = divmod(int(best[i]), bins)
                if b < len(edges[f]):
                    feature[t, nodes - 1 + i], bound[t, nodes - 1 + i] = f, edges[f][b]
            at = nodes - 1 + node
            node = 2 * node + (x[np.arange(len(y)), feature[t, at]] > bound[t, at])
        leaf[t] = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + penalty)
        score += leaf[t][node]
    return BoostedTrees(base, feature, bound, leaf)


def tree_scores(model: BoostedTrees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of statistics."""
    trees, node = np.arange(len(model.feature)), np.zeros((len(x), len(model.feature)), np.int64)
    depth = model.leaf.shape[1].bit_length() - 1
    for level in range(depth):
        at = 2**level - 1 + node
        node = 2 * node + (np.take_along_axis(x, model.feature[trees, at], 1) > model.bound[trees, at])
    return 1 / (1 + np.exp(-model.base - model.leaf[trees, node].sum(axis=1)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", most_labels: int = 20_000) -> BoostedTrees:
    """Fit the trees on at most most_labels labelled documents, chosen by a hash of their id.

    Rows without a label are left out. Without any labelled text, or with one class only, every score is the share of
    label 1 (one half if there is none).
    """
    labelled = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = (labelled.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_labels))
    wanted = dict(chosen.collect())

    def measure(ids, column):
        x = text_statistics(Texts(column))
        return [ids, pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))]

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    sample = docs.join(F.broadcast(chosen.select(F.col("id").alias(id_col))), id_col, "left_semi")
    found = map_texts(sample, id_col, text_col, lambda: measure, f"id {kind}, x array<double>").collect()
    found.sort()
    x = np.array([row.x for row in found]).reshape(-1, STATISTICS)
    return fit_trees(x, np.array([wanted[row.id] for row in found], dtype=np.float64))


def quality_score(model: BoostedTrees) -> Callable[[str | Column], Column]:
    """Column function: text to the probability of label 1. A null text is scored as an empty one."""
    return text_udf(lambda: lambda column: pa.array(tree_scores(model, text_statistics(Texts(column)))), "double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.select("*", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
