"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the documents of one range of document ids: blocks of so many token ids, then a table of its documents (an
Arrow stream of id and token count), the blocks' offsets, and a fixed tail that says where these start. As every id has
the same width, any run of tokens is found from the offsets and unpacked with a few NumPy operations: files can be read
whole or at random places. An index beside the files names those that belong to the data set and the tokens before each,
so files that a lost executor left behind are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchboard.llm.batches import Texts, slices
from switchboard.llm.bpe import BytePairEncoder, binary_array
from switchboard.session import shared_dir

BLOCK = 1 << 16
READ_TOKENS = 1 << 21
LANES = 64  # so many ids fill whole 64-bit words at any width
MAGIC = b"packids1"
TAIL = struct.Struct("<QQQQQ8s")  # tokens, bits per token, tokens per block, start of document table and offsets, MAGIC


def bits_needed(vocabulary: int) -> int:
    """Width that holds every id below vocabulary."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other in so many bits each, lowest bit first. An id that needs more bits is an error."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"token id {ids.max()} does not fit in {bits} bits")
    rows = -(-len(ids) // LANES)
    lanes = np.pad(ids, (0, rows * LANES - len(ids))).astype(np.uint64).reshape(rows, LANES).T.copy()
    words = np.zeros((bits, rows), dtype="<u8")
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first count ids of packed data."""
    rows = -(-count // LANES)
    size = rows * bits * 8
    words = np.frombuffer(data[:size].ljust(size, b"\0"), "<u8").reshape(rows, bits).T.copy()
    ids, mask = np.empty((LANES, rows), dtype="<u4"), np.uint64((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value |= words[word + 1] << np.uint64(64 - shift)
        ids[lane] = value & mask
    return ids.T.reshape(-1)[:count]


class LibraryEncoder(BytePairEncoder):
    """Byte-level BPE by the tokenizers library, which sees every distinct piece of text once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)
        return [np.array(e.ids, dtype=np.int32) for e in encoded]


class _FileWriter:
    """Writes one file of token ids block by block; holds a block of ids and the document table."""

    def __init__(self, out: pa.NativeFile, bits: int, block: int):
        self.out, self.bits, self.block = out, bits, block
        self.rest, self.tokens, self.documents, self.offsets = np.empty(0, np.int64), 0, [], []

    def add(self, names: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(pa.RecordBatch.from_arrays([names, pa.array(counts, pa.int64())], names=["id", "n_tokens"]))
        self.tokens += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // self.block * self.block
        for start in range(0, whole, self.block):
            self._write(ids[start:start + self.block])
        self.rest = ids[whole:]

    def _write(self, ids: np.ndarray) -> None:
        self.offsets.append(self.out.tell())
        self.out.write(pack(ids, self.bits))

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        table = self.out.tell()
        with pa.ipc.new_stream(self.out, self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        offsets = self.out.tell()
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(TAIL.pack(self.tokens, self.bits, self.block, table, offsets, MAGIC))
        self.out.close()


class TokenFile:
    """One file of token ids, read at any place."""

    def __init__(self, fs: FileSystem, path: str):
        self.file = fs.open_input_file(path)
        size = self.file.size()
        tail = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        self.tokens, self.bits, self.block, self.table, offsets, magic = tail
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of packed token ids")
        self.offsets = np.frombuffer(self.file.read_at(size - TAIL.size - offsets, offsets), "<u8")
        self.stop = offsets

    def documents(self) -> pa.Table:
        """Document ids and token counts, in the order of their tokens."""
        return pa.ipc.open_stream(self.file.read_at(self.stop - self.table, self.table)).read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids from start to before stop; only the blocks that hold them are read."""
        stop = min(stop, self.tokens)
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        before = first * self.block
        begin = int(self.offsets[first])
        end = int(self.offsets[last + 1]) if last + 1 < len(self.offsets) else self.table
        count = min((last + 1) * self.block, self.tokens) - before
        return unpack(self.file.read_at(end - begin, begin), count, self.bits)[start - before:stop - before]


def write_token_files(docs: DataFrame, path: str, make_encoder: Callable[[], BytePairEncoder], vocabulary: int, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> None:
    """Encode texts and write their token ids, each text's followed by end_id, to a new folder in the order of id_col.

    One file per shuffle partition (spark.sql.shuffle.partitions), none for an empty table. Null texts are empty, null
    ids come first, and rows that share an id are ordered by a hash of their text. The folder must be on a file system
    that the executors share.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    bits = bits_needed(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder, part = None, make_encoder(), TaskContext.get().partitionId()
        for batch in batches:
            for place, count in slices(batch.column("text")):
                names, texts = (batch.column(name).slice(place, count) for name in ("id", "text"))
                if writer is None:
                    fs, folder = FileSystem.from_uri(path)
                    name = f"{part:06d}-{uuid.uuid4().hex}.ids"
                    writer = _FileWriter(fs.open_output_stream(f"{folder}/{name}"), bits, block)
                ids, borders = encoder.encode(Texts(texts))
                writer.add(names, np.diff(borders) + 1, np.insert(ids, borders[1:], end_id))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "tokens": [writer.tokens]})

    fs, folder = FileSystem.from_uri(path)
    fs.create_dir(folder)
    files = sorted(rows.mapInArrow(write, "part long, file string, tokens long").collect())
    starts = np.cumsum([0, *(file.tokens for file in files)])[:-1]
    index = {"file": pa.array([file.file for file in files], pa.string()), "start": pa.array(starts, pa.int64()),
             "tokens": pa.array([file.tokens for file in files], pa.int64())}
    pq.write_table(pa.table(index), f"{folder}/index.parquet", filesystem=fs)


def token_index(path: str) -> list[tuple[str, int, int]]:
    """File name, tokens before it and its own tokens, for every file of a data set."""
    fs, folder = FileSystem.from_uri(path)
    return list(zip(*pq.read_table(f"{folder}/index.parquet", filesystem=fs).to_pydict().values()))


def token_range(path: str, start: int, stop: int) -> np.ndarray:
    """Token ids from start to before stop, counted over the whole data set."""
    fs, folder = FileSystem.from_uri(path)
    parts = [TokenFile(fs, f"{folder}/{name}").ids(max(0, start - first), stop - first)
             for name, first, tokens in token_index(path) if first < stop and first + tokens > start]
    return np.concatenate([np.empty(0, "<u4"), *parts])


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Every document of a data set: id, start (tokens before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    files = token_index(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(path)
        for name, before, _ in (files[i] for batch in batches for i in batch.column(0).to_pylist()):
            file = TokenFile(fs, f"{folder}/{name}")
            table = file.documents().combine_chunks()
            borders = np.r_[0, np.cumsum(table["n_tokens"].to_numpy())]
            at = 0
            while at < len(table):
                end = max(at + 1, int(np.searchsorted(borders, borders[at] + READ_TOKENS, side="right")) - 1)
                ids = file.ids(int(borders[at]), int(borders[end]))
                packed = binary_array(ids.view(np.uint8), (borders[at:end + 1] - borders[at]) * 4)
                rows = table.slice(at, end - at)
                names, counts = (rows[column].combine_chunks() for column in ("id", "n_tokens"))
                yield pa.RecordBatch.from_arrays([names, pa.array(before + borders[at:end]), counts, packed],
                                                 names=["id", "start", "n_tokens", "ids"])
                at = end

    places = spark.range(0, len(files), 1, max(1, len(files)))
    return places.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, read the files back, and list where each document lies in them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    model, vocabulary = tokenizer.to_str(), tokenizer.get_vocab_size()
    out = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), out, lambda: LibraryEncoder(model), vocabulary, end_id=2)
    return read_token_files(spark, out).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
