"""Byte-level BPE encoding and decoding with a rank file in tiktoken's format.

The split pattern cuts texts into pieces, and every distinct piece is tokenised once per task: pieces of similar length
form one padded matrix of token ids, in which every row merges its leftmost pair of minimum rank per round until no
pair of any row is in the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.batches import Texts, text_udf
from switchboard.llm.words import span_hashes

# The rank file's split pattern:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, NUMBER, OTHER = range(4)

NO_PAIR = np.int32(2**31 - 1)
LONGEST_ROW = 128
CACHED_PIECES = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Hash table from a pair of token ids to the id of the joined token, with linear probing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.known = pairs
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys = np.fromiter(pairs, dtype=np.int64, count=len(pairs))
        values = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where the joined bytes are no token; negative ids stand for padding."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.values[slot], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != -1) & (keys >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found.reshape(left.shape)


@functools.cache
def character_kinds() -> np.ndarray:
    """Kind of every code point as the split pattern sees it. White space is Unicode's White_Space property."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        matches = regex.compile(pattern + "+").finditer("".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))))
        for start, end in (m.span() for m in matches):
            kinds[start + 0x800 * (start >= 0xD800):end + 0x800 * (end > 0xD800)] = kind
    return kinds


def split_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every match of the split pattern, found from the borders between kinds of characters."""
    points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), "<u4")
    heads = np.flatnonzero((texts.data & 0xC0) != 0x80)
    kind = character_kinds()[points]
    border = np.zeros(len(points) + 4, dtype=bool)
    border[np.searchsorted(heads, texts.offsets)] = True
    cut = border.copy()
    cut[1:len(kind)] |= kind[1:] != kind[:-1]
    # White space before a word leaves its last character, which joins the word if it is a plain space.
    words = np.flatnonzero(cut[:len(kind)] & ~border[:len(kind)] & (kind != SPACE))
    words = words[kind[words - 1] == SPACE]
    cut[words - 1] = True
    cut[words[points[words - 1] == 32]] = False
    # A contraction counts only where a match starts with its apostrophe.
    marks = np.flatnonzero(cut[:len(kind)] & (points == 39))
    following = np.r_[points, np.zeros(3, np.uint32)]
    for letters in CONTRACTIONS:
        found = marks
        for k, letter in enumerate(letters, 1):
            found = found[(following[found + k] == ord(letter)) & ~border[found + k]]
        cut[found + 1] = False
        cut[found + 1 + len(letters)] = True
    start = heads[np.flatnonzero(cut[:len(kind)])]
    return start, np.r_[start[1:], len(texts.data)][:len(start)]


class BytePairEncoder:
    """Tokenises texts; keeps the tokens of a fixed number of distinct pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.ranks = ranks
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.tokens = np.empty(0, np.int32)

    def pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of every piece."""
        result: list[np.ndarray | None] = [None] * len(pieces)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        low = 1
        while low <= LONGEST_ROW:
            high = low + max(1, low // 4)
            rows = np.flatnonzero((lengths >= low) & (lengths < high) & (lengths <= LONGEST_ROW))
            if len(rows):
                self._bucket(rows, [pieces[i] for i in rows], min(high - 1, LONGEST_ROW), result)
            low = high
        for i in np.flatnonzero(lengths > LONGEST_ROW):
            result[i] = self._long_piece(pieces[i])
        return result

    def _bucket(self, rows: np.ndarray, pieces: list[bytes], width: int, result: list) -> None:
        padded = b"".join(piece.ljust(width, b"\0") for piece in pieces)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        ids[:, :width] = self.byte_ids[np.frombuffer(padded, np.uint8).reshape(-1, width)]
        ids[np.arange(width + 1) >= sizes[:, None]] = -1
        for i in np.flatnonzero([piece in self.ranks for piece in pieces]):
            ids[i, 0], sizes[i] = self.ranks[pieces[i]], 1
            ids[i, 1:] = -1
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        columns = np.arange(width + 1)
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            done = best == NO_PAIR
            for i in np.flatnonzero(done):
                result[rows[i]] = ids[i, :sizes[i]]
            if done.all():
                return
            live = ~done
            ids, ranks, rows, sizes, at, best = ids[live], ranks[live], rows[live], sizes[live] - 1, at[live], best[live]
            row = np.arange(len(ids))
            later = columns[:-1] > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ids[row, at] = best
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_PAIR
            ranks[row, at] = self.pairs.find(ids[row, at], ids[row, at + 1])
            before = row[at > 0]
            ranks[before, at[before] - 1] = self.pairs.find(ids[before, at[before] - 1], ids[before, at[before]])

    def _long_piece(self, piece: bytes) -> np.ndarray:
        """The same merges in the same order for one long piece, with a heap of pairs in place of a matrix row."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        known = self.pairs.known
        heap = [(known[key], i, key) for i in range(len(ids) - 1) if (key := ids[i] << 32 | ids[i + 1]) in known]
        heapq.heapify(heap)
        while heap:
            rank, i, key = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else len(ids)
            if j >= len(ids) or ids[i] << 32 | ids[j] != key:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else len(ids)
                if right < len(ids) and (key := ids[left] << 32 | ids[right]) in known:
                    heapq.heappush(heap, (known[key], left, key))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Tokenise new pieces and remember them by their hash."""
        ids = self.pieces(pieces)
        count = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        begin = len(self.tokens) + np.cumsum(count) - count
        self.tokens = np.concatenate([self.tokens, *ids])
        order = np.argsort(both := np.concatenate([self.hashes, hashes]))
        self.hashes = both[order]
        self.begin, self.count = np.r_[self.begin, begin][order], np.r_[self.count, count][order]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the borders of each text's ids in it."""
        start, end = split_pieces(texts)
        distinct, first, piece = np.unique(span_hashes(texts.data, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_PIECES:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.r_[self.hashes, np.uint64(0)][at] != distinct
        new |= at == len(self.hashes)
        if new.any():
            data = texts.data.tobytes()
            self.learn(distinct[new], [data[a:b] for a, b in zip(start[first[new]], end[first[new]])])
        at = np.searchsorted(self.hashes, distinct)
        begin, count = self.begin[at][piece], self.count[at][piece]
        return self.tokens[runs(begin, count)], np.r_[0, np.cumsum(count)][np.searchsorted(start, texts.offsets)]


def runs(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of every run, one run after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + count, count)


def binary_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Arrow array of byte strings data[borders[i]:borders[i + 1]]."""
    buffers = [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, buffers)


def token_encoder(ranks: dict[bytes, int]) -> Callable:
    """Column function: text to token ids, packed as little-endian unsigned 32-bit integers. Null or empty: no ids."""

    def make():
        encoder = BytePairEncoder(ranks)

        def encode(column):
            ids, borders = encoder.encode(Texts(column))
            return binary_array(ids.astype("<u4").view(np.uint8), borders * 4)

        return encode

    return text_udf(make, "binary")


def token_decoder(ranks: dict[bytes, int]) -> Callable:
    """Column function: packed token ids back to bytes. Null or no ids: no bytes."""

    def make():
        size = np.zeros(max(ranks.values(), default=0) + 1, dtype=np.int64)
        size[list(ranks.values())] = list(map(len, ranks))
        table = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        place = np.cumsum(size) - size

        def decode(column):
            packed = Texts(column)
            ids = packed.data.view("<u4")
            ends = np.r_[0, np.cumsum(size[ids])]
            return binary_array(table[runs(place[ids], size[ids])], ends[packed.offsets // 4])

        return decode

    return text_udf(make, "binary")


def document_tokens(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of every document after encoding it and decoding the ids again."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = docs.select("doc_id", token_encoder(ranks)("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", token_decoder(ranks)("ids").alias("decoded"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
