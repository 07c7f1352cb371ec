"""Language identification with a byte-level convolutional network.

A text is cut into windows of fixed length over its whole extent. Filters of several widths slide over a window's
bytes, each filter keeps its largest response, and a softmax layer turns these maxima into language scores. Training
and prediction run in NumPy; a trained filter is a table from byte pairs to its partial response.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.batches import Texts, map_texts, text_udf

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_PARTS = 64
BLOCK = 512
UNKNOWN = "und"

# Letters keep their identity regardless of case, bytes of multi-byte characters too; all else is one symbol, 0.
SYMBOL = np.zeros(256, dtype=np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, 155)
SYMBOLS = 155


class LanguageModel(NamedTuple):
    """Languages in order, per width a table (position, symbol, filter), biases, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and symbols of every window; the last window of a text is filled up with 0."""
    count = -(-np.diff(texts.offsets) // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    begin = texts.offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    at = begin[:, None] + np.arange(WINDOW)
    return text, np.where(at < texts.offsets[text + 1][:, None], SYMBOL[texts.data[np.minimum(at, len(texts.data) - 1)]], 0)


def train(symbols: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 5, batch: int = 128,
          rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit the network to windows by Adam with a falling rate; only the position that gave a filter's maximum receives its gradient."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(len(WIDTHS) * FILTERS, np.float32),
               rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    share = np.bincount(labels, minlength=len(languages)) / len(labels)
    steps = epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            s, y, step = symbols[rows], labels[rows], step + 1
            peaks, places = [], []
            for width, table in zip(WIDTHS, params):
                response = sum(table[j][s[:, j:WINDOW - width + 1 + j]] for j in range(width))
                place = response.argmax(axis=1)
                places.append(place)
                peaks.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(peaks, axis=1) + params[-3], 0)
            scores = hidden @ params[-2] + params[-1]
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(y)), y] -= 1
            chance /= (len(y) * len(languages) * share[y])[:, None]
            back = (chance @ params[-2].T) * (hidden > 0)
            grads = [np.zeros_like(p) for p in params[:len(WIDTHS)]]
            for k, (width, place) in enumerate(zip(WIDTHS, places)):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    hit = np.take_along_axis(s, place + j, 1)
                    np.add.at(grads[k][j], (hit, np.arange(FILTERS)), part)
            grads += [back.sum(axis=0), hidden.T @ chance, chance.sum(axis=0)]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return LanguageModel(languages, params[:len(WIDTHS)], params[-3], params[-2], params[-1])


def predict(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language and its probability for every text, from the mean scores of its windows."""
    pairs = [(t[0][:, None] + t[1][None]).reshape(-1, FILTERS) for t in model.tables]
    tail = (model.tables[2][2][:, None] + model.tables[2][3][None]).reshape(-1, FILTERS)
    text, symbols = windows(texts)
    total, weight = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for start in range(0, len(text), BLOCK):
        s, rows = symbols[start:start + BLOCK], text[start:start + BLOCK]
        pair = s[:, :-1] * SYMBOLS + s[:, 1:]
        hidden = np.concatenate([
            pairs[0].take(pair, axis=0).max(axis=1),
            (pairs[1].take(pair[:, :-1], axis=0) + model.tables[1][2].take(s[:, 2:], axis=0)).max(axis=1),
            (pairs[2].take(pair[:, :-2], axis=0) + tail.take(pair[:, 2:], axis=0)).max(axis=1),
        ], axis=1)
        scores = np.maximum(hidden + model.bias, 0) @ model.weights + model.offset
        letters = np.count_nonzero(s, axis=1)
        np.add.at(total, rows, scores * letters[:, None])
        np.add.at(weight, rows, letters)
    total /= np.maximum(weight, 1)[:, None]
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    return chance.argmax(axis=1), chance.max(axis=1)


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    known = texts.sums((SYMBOL[texts.data] > 0) & (SYMBOL[texts.data] < 27)) > 0
    for i in np.flatnonzero(~known & (np.diff(texts.offsets) > 0)):
        text = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
        known[i] = bool((text >= 128).any()) and any(map(str.isalpha, text.tobytes().decode()))
    return known


def with_letter(column: str | Column) -> Column:
    """Column function: whether a text holds a letter of any script."""
    return text_udf(lambda: lambda texts: pa.array(has_letter(Texts(texts))), "boolean")(column)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = 1000, windows_per_doc: int = 8) -> LanguageModel | None:
    """Train on at most docs_per_language texts of every language, windows spread over each whole text.

    Rows without a language or text are left out; the texts are chosen by a hash of their id, and an id
    with several languages counts under one of them. None if none is left.
    """
    order = F.xxhash64("id"), "id"
    # The first of every part, then the first of those: a frequent language's rows never meet in one task.
    part = F.pmod(order[0], F.lit(SAMPLE_PARTS))
    named = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = named.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    for keys in (["lang", part], ["lang"]):
        rank = Window.partitionBy(*keys).orderBy(*order)
        chosen = chosen.withColumn("n", F.row_number().over(rank)).where(F.col("n") <= docs_per_language).drop("n")
    languages = dict(chosen.collect())
    if not languages:
        return None

    def cut(ids, column):
        text, symbols = windows(Texts(column))
        size = np.bincount(text, minlength=len(ids))
        place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
        wanted = np.minimum(size, windows_per_doc)[text]
        keep = (place * wanted) // size[text] != ((place - 1) * wanted) // size[text]
        full = np.count_nonzero(symbols, axis=1) > 0
        keep &= full
        packed = symbols[keep].astype(np.uint8)
        return [ids.take(pa.array(text[keep])), pa.array(place[keep]), pa.array([w.tobytes() for w in packed], pa.binary())]

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    sample = docs.join(F.broadcast(chosen.select(F.col("id").alias(id_col)).distinct()), id_col, "left_semi")
    found = map_texts(sample, id_col, text_col, lambda: cut, f"id {kind}, place long, symbols binary").collect()
    found.sort()
    names = sorted(set(languages.values()))
    if not found:
        return None
    symbols = np.frombuffer(b"".join(row.symbols for row in found), np.uint8).reshape(-1, WINDOW).astype(np.int32)
    return train(symbols, np.array([names.index(languages[row.id]) for row in found]), names)


def language_of(model: LanguageModel | None) -> Callable[[str | Column], Column]:
    """Column function: text to struct (lang, score). Without a letter, a text or a model: `und` with score 0."""

    def make():
        def function(column):
            texts = Texts(column)
            if model is None or not len(texts.data):
                return pa.StructArray.from_arrays(
                    [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang", "score"])
            index, score = predict(model, texts)
            known = has_letter(texts)
            lang = np.where(known, np.array(model.languages, dtype=object)[index], UNKNOWN)
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))],
                                              ["lang", "score"])

        return function

    return text_udf(make, "lang string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from the named languages of two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
