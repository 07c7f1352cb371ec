"""Quality rule on repetition inside a document, from suffix arrays over its words.

A suffix array sorts all suffixes of a text; neighbours in it share the longest common prefixes (LCP), and runs of
neighbours with a common prefix (LCP intervals) are exactly the repeated passages. The union of their spans gives the
repeated share of a text, the deepest interval its longest repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.batches import Texts, map_texts
from switchboard.llm.words import Words, mixed, per_text, span_hashes, split_words

SYMBOLS = b"#*$%&|<>"
MIN_REPEAT = 5
SCHEMA = ("id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeat_chars long, longest_repeat long")


def common_prefixes(words: Words, least: int) -> np.ndarray:
    """For every word position, the length of the longest passage from there that also starts elsewhere in its text.

    Lengths under least are given as 0. Suffixes are sorted by prefix doubling over all texts of the batch at once;
    the ranks of every doubling are kept, and a common prefix is the sum of the doublings in which neighbours agree.
    """
    n = len(words.hash)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    symbol = mixed(words.hash + words.text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    ends = np.searchsorted(words.text, words.text, side="right")
    order = np.argsort(symbol)
    first = np.flatnonzero(np.r_[True, symbol[order][1:] != symbol[order][:-1]])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
    sizes = np.repeat(np.diff(np.r_[first, n]), np.diff(np.r_[first, n]))
    active = order[sizes > 1]
    levels, step = [rank], 1
    while len(active):
        beyond = active + step
        second = np.where(beyond < ends[active], rank[np.minimum(beyond, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + second
        by = np.argsort(key, kind="stable")
        active, key, group = active[by], key[by], rank[active[by]]
        new_group, new_key = np.r_[True, group[1:] != group[:-1]], np.r_[True, key[1:] != key[:-1]]
        place = np.arange(len(active))
        group_at = np.maximum.accumulate(np.where(new_group, place, 0))
        key_at = np.maximum.accumulate(np.where(new_key, place, 0))
        rank = rank.copy()
        rank[active] = group + key_at - group_at
        levels.append(rank)
        alone = new_key & np.r_[new_key[1:], True]
        active = active[~alone]
        step *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    known = min(least.bit_length() - 1, len(levels) - 1)
    near = np.flatnonzero(levels[known][suffixes[1:]] == levels[known][suffixes[:-1]])
    a, b = suffixes[near], suffixes[near + 1]
    shared = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        open_ = (x < ends[a]) & (y < ends[b])
        same = open_ & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        shared += same * (1 << k)
    shared[shared < least] = 0
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def covered_words(longest: np.ndarray) -> np.ndarray:
    """Whether each word lies in the union of the repeated spans."""
    at = np.flatnonzero(longest)
    edge = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + longest[at], -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([texts.offsets[1:], breaks]), kind="stable")
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    rough = mixed(span_hashes(texts.data, start, np.minimum(end, start + 32)) + (end - start).astype(np.uint64))
    rough = mixed(rough + text.astype(np.uint64))
    order = np.argsort(rough, kind="stable")
    same = rough[order][1:] == rough[order][:-1]
    twins = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    found, seen = np.zeros(len(texts), dtype=np.int64), set()
    for i in twins:
        line = (text[i], texts.data[start[i]:end[i]].tobytes())
        if line in seen:
            found[text[i]] += 1
        seen.add(line)
    return found


def repetition_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repetition measures of every whole text.

    Returns one row per input row: id, n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words (words inside a passage of five or more words found twice or more), repeat_chars (their code
    points) and longest_repeat (words). A null or empty text has zeros everywhere; ids pass through, null ones too.
    Overlapping repeats count: in `a a a a a a` every word is repeated.
    """
    symbols = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))

    def measure(ids, column):
        texts = Texts(column)
        words = split_words(texts)
        heads = np.zeros(len(texts.data) + 1, dtype=np.int64)
        np.cumsum((texts.data & 0xC0) != 0x80, out=heads[1:])
        chars = heads[words.end] - heads[words.start]
        longest = common_prefixes(words, MIN_REPEAT)
        covered = covered_words(longest)
        deepest = np.zeros(len(texts), dtype=np.int64)
        np.maximum.at(deepest, words.text[longest > 0], longest[longest > 0])
        return [ids, per_text(words, texts), per_text(words, texts, chars), texts.sums(symbols[texts.data]),
                repeated_lines(texts, words), per_text(words, texts, covered), per_text(words, texts, chars * covered),
                deepest]

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return map_texts(docs, id_col, text_col, lambda: measure, SCHEMA.format(id=kind))


def repetition_verdict(stats: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                       max_repeat_chars: float = 0.25, max_longest: int = 100) -> DataFrame:
    """Add base_failed and kept to repetition_statistics.

    base_failed: under min_words words, or more than max_repeat_percent of the words repeated. kept: passed that, at
    most max_repeat_chars of the characters lie in repeated passages, and none of these is over max_longest words.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    fine = (F.col("repeat_chars") <= max_repeat_chars * F.col("word_chars")) & (F.col("longest_repeat") <= max_longest)
    return stats.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat themselves too much to train on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    result = repetition_verdict(repetition_statistics(docs))
    return result.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "repeat_chars", "longest_repeat")
