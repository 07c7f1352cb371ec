"""Near-copies among documents: an exact Jaccard join of word shingles with a count-vector R-tree.

1. Every text becomes a set of shingle hashes. Texts with equal sets form one class, and only classes are compared.
2. Sets of similarity t share one of their first (1 - t) n + 1 shingles in any common order. Rare shingles come first,
   so a passage that many documents hold rarely decides. Classes that share such a shingle form a block, cut where
   their sizes differ too much for similar sets. Blocks that overlap much are joined.
3. Shingles are hashed into groups, and a class's counts per group are a point. The sum of the smaller counts bounds
   the overlap of two sets. An R-tree over the points of a block finds the pairs that this bound allows. Points have
   a coordinate per GROUP_SIZE shingles, as few large groups would bound nothing; the tree sees them folded to LEAST.
4. Pairs are verified on the full sets. First every class is compared with a few leaders of its neighbourhood; then only
   pairs whose components still differ. A large group of copies thus costs links in proportion to its size, and no link
   between components is missed.

Near-copies share many blocks. Every class carries its first few block numbers, so that a pair is left to an earlier
block that is known to hold both; the first block they share never leaves it.

A block is compared in cells of bounded size, each by itself, so no task has to hold a large block. Leaders of a large
block go to all its cells; later every two of its parts that can hold unjoined pairs meet in a cell.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.batches import Texts, map_texts, slices
from switchboard.llm.components import connected_components, spanning_forest
from switchboard.llm.stored import stored
from switchboard.llm.words import mixed, ngram_hashes, split_words

SHINGLE = 5
GROUP_SIZE = 2
LEAST = 16
LEADERS = 8
FIRST_BLOCKS = 16
LEAF = 64
CELL = 4096
SHARED = 256
COMMON = 8
MOST_COMMON = 1 << 19
FILTER_BITS = 26
# The two counts that each byte of a packed vector holds, as bytes of their own.
COUNT_PAIRS = (np.arange(256) & 15 | np.arange(256) >> 4 << 8).astype("<u2")


def shingle_sets(texts: Texts, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and the borders of each text's part.

    Words are folded from A-Z to a-z. A text of fewer than n words has its whole sequence as its only shingle.
    """
    words = split_words(texts, lower=True)
    at, grams = ngram_hashes(words, n)
    text = words.text[at]
    edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
    count = np.diff(edges)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = np.array([hash_of_run(words.hash[edges[i]:edges[i + 1]]) for i in short], dtype=np.uint64)
    text, grams = np.concatenate([text, short]), np.concatenate([grams, whole])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[fresh], np.searchsorted(text[fresh], np.arange(len(texts) + 1))


def hash_of_run(hashes: np.ndarray) -> np.uint64:
    total = np.array([len(hashes)], dtype=np.uint64)
    for h in hashes:
        total = mixed(total * np.uint64(3) + h)
    return total[0]


def sums_between(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of the values of every part, modulo 2**64."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[borders[1:]] - total[borders[:-1]]


def set_classes(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """A 64-bit number per set, the same for equal sets; it does not depend on the order of the members."""
    return mixed(sums_between(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)), borders) + np.diff(borders).astype(np.uint64)).view(np.int64)


def vector_lengths(sizes: np.ndarray) -> np.ndarray:
    """Coordinates of the count vectors of sets of these sizes: powers of two."""
    return LEAST << np.maximum(0, np.ceil(np.log2(np.maximum(sizes, 1) / GROUP_SIZE / LEAST))).astype(np.int64)


def packed_counts(counts: np.ndarray) -> bytes:
    """A count vector with two counts per byte, or one if any needs more than four bits."""
    return (counts if counts.max() > 15 else counts[::2] | counts[1::2] << 4).tobytes()


def unpacked_counts(vectors: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """All vectors' counts, one after the other; a vector with fewer bytes than coordinates has two counts per byte."""
    if all(len(vector) < length for vector, length in zip(vectors, lengths)):
        return COUNT_PAIRS[np.frombuffer(b"".join(vectors), np.uint8)].view(np.uint8)
    whole = (v if len(v) == n else COUNT_PAIRS[np.frombuffer(v, np.uint8)].tobytes() for v, n in zip(vectors, lengths.tolist()))
    return np.frombuffer(b"".join(whole), np.uint8)


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, class, size of its set and counts per group."""

    def sign(ids, column):
        sets, borders = shingle_sets(Texts(column))
        groups = vector_lengths(np.diff(borders))
        edges = np.r_[0, np.cumsum(groups)]
        rows = np.repeat(np.arange(len(ids)), np.diff(borders))
        group = (sets >> np.uint64(20)).astype(np.int64) & (groups[rows] - 1)
        counts = np.minimum(np.bincount(edges[rows] + group, minlength=edges[-1]), 255).astype(np.uint8)
        return [ids, set_classes(sets, borders), np.diff(borders),
                pa.array([packed_counts(counts[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())]

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return map_texts(docs, id_col, text_col, lambda: sign, f"id {kind}, class long, size long, counts binary")


def common_shingles(docs: DataFrame, text_col: str, least: int = COMMON, most: int = MOST_COMMON) -> list[tuple[int, int]]:
    """Shingles found in several sets of one partition, with their summed counts; the most frequent ones if many.

    They only decide in which order shingles are compared, so what is missing here costs time, never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                sets, borders = shingle_sets(Texts(batch.column(0).slice(*part)))
                _, first = np.unique(set_classes(sets, borders), return_index=True)
                keep = np.zeros(len(borders) - 1, dtype=bool)
                keep[first] = True
                found, times = np.unique(sets[np.repeat(keep, np.diff(borders))], return_counts=True)
                both, place = np.unique(np.concatenate([keys, found[times > 1]]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, times[times > 1]]), len(both)).astype(np.int64)
                keys = both
        keys, counts = keys[counts >= least], counts[counts >= least]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    found = docs.select(text_col).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return [tuple(row) for row in found.orderBy(F.desc("n"), "shingle").limit(most).collect()]


def prefixes(sets: np.ndarray, borders: np.ndarray, percent: int, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of each set's first shingles, common ones last, as many as a linked set must meet."""
    size = np.diff(borders)
    length = size - -(-size * percent // 100) + 1
    rows = np.repeat(np.arange(len(size)), size)
    weight = np.zeros(len(sets), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, sets), len(common) - 1)
        weight = np.where(common[at] == sets, ranks[at], 0)
    order = np.arange(len(sets))
    mixed_rows = np.unique(rows[weight > 0])
    touched = np.isin(rows, mixed_rows, kind="table") if len(mixed_rows) else np.zeros(len(rows), dtype=bool)
    part = np.flatnonzero(touched)
    order[part] = part[np.lexsort((sets[part], weight[part], rows[part]))]
    return order[np.arange(len(sets)) - borders[rows] < length[rows]]


def shared_blocks(docs: DataFrame, text_col: str, percent: int, common: list[tuple[int, int]]) -> DataFrame:
    """(block, class) for all classes that share a prefix shingle with another class.

    A block is named after its two smallest classes, and blocks of one name are one. Versions of a text share many
    shingles, each with most of the others, so they meet in a few blocks instead of one per shingle. Classes are hashes:
    two sets of classes have the same two smallest with a chance of about the square of their similarity, so blocks with
    little in common stay apart.

    Shingles travel packed: one row per slice of texts and range of shingles, not one row per shingle.
    """
    keys = np.array([shingle for shingle, _ in common], dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, ranks = keys[order], np.array([n for _, n in common], dtype=np.int64)[order]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                sets, borders = shingle_sets(Texts(batch.column(0).slice(*part)))
                classes = set_classes(sets, borders)
                _, first = np.unique(classes, return_index=True)
                keep = np.zeros(len(classes), dtype=bool)
                keep[first] = True
                rows = np.repeat(np.arange(len(classes)), np.diff(borders))
                at = prefixes(sets, borders, percent, keys, ranks)
                at = at[keep[rows[at]]]
                shingle = mixed(sets[at])
                owner = (shingle >> np.uint64(32)).astype(np.int64) % ranges
                order = np.argsort(owner, kind="stable")
                edges = np.searchsorted(owner[order], np.arange(ranges + 1))
                shingle, klass = shingle[order].astype(np.uint32), classes[rows[at]][order]
                size = np.diff(borders)[rows[at]][order].astype(np.uint32)
                full = np.flatnonzero(np.diff(edges))
                pack = lambda a: pa.array([a[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(full), pack(shingle), pack(klass), pack(size)],
                                                 names=["part", "shingles", "classes", "sizes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: dict[int, list] = {}
        for batch in batches:
            for part, *arrays in zip(*batch.columns):
                packed.setdefault(part.as_py(), []).append([array.as_py() for array in arrays])
        while packed:
            _, pairs = packed.popitem()
            shingle, klass, size = (np.frombuffer(b"".join(p[i] for p in pairs), kind)
                                    for i, kind in enumerate((np.uint32, np.int64, np.uint32)))
            order = np.argsort(shingle, kind="stable")
            shingle, klass, size = shingle[order], klass[order], size[order]
            twin = np.zeros(len(shingle) + 1, dtype=bool)
            twin[1:-1] = shingle[1:] == shingle[:-1]
            keep = twin[1:] | twin[:-1]
            shingle, klass, size = shingle[keep], klass[keep], size[keep].astype(np.int64)
            order = np.lexsort((klass, size, shingle))
            shingle, klass, size = shingle[order], klass[order], size[order]
            fresh = np.ones(len(klass), dtype=bool)
            fresh[1:] = (shingle[1:] != shingle[:-1]) | (klass[1:] != klass[:-1])
            shingle, klass, size = shingle[fresh], klass[fresh], size[fresh]
            # Sets cannot be similar across a gap in their sizes.
            near = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:])
            start = np.flatnonzero(np.r_[True, ~near]) if len(shingle) else np.empty(0, np.int64)
            borders = np.r_[start, len(shingle)]
            _, first = np.unique(sums_between(mixed(klass.view(np.uint64)), borders), return_index=True)
            wanted = np.zeros(len(start), dtype=bool)
            wanted[first] = True
            wanted &= np.diff(borders) > 1
            klass, members = klass[np.repeat(wanted, np.diff(borders))], np.diff(borders)[wanted]
            run = np.repeat(np.arange(len(members)), members)
            klass = klass[np.lexsort((klass, run))]
            least = np.cumsum(members) - members
            block = mixed(mixed(klass[least].view(np.uint64)) + klass[least + 1].view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(block[run].view(np.int64)), pa.array(klass)], names=["block", "class"])

    packed = docs.select(text_col).mapInArrow(cut, "part long, shingles binary, classes binary, sizes binary")
    return packed.repartition(ranges, "part").mapInArrow(meet, "block long, class long").distinct()


class Points:
    """Count vectors of several classes; their lengths are powers of two, so that a longer one folds to a shorter one."""

    def __init__(self, vectors: list[bytes], sizes: np.ndarray, percent: int):
        self.length, self.sizes, self.percent = vector_lengths(sizes), sizes, percent
        self.data = unpacked_counts(vectors, self.length)
        self.start = np.cumsum(self.length) - self.length

    def folded(self, rows: np.ndarray, length: int, to: int) -> np.ndarray:
        """Vectors of one length, folded to another."""
        return self.data[self.start[rows][:, None] + np.arange(length)].reshape(-1, length // to, to).sum(axis=1, dtype=np.int32)

    def coarse(self, rows: np.ndarray) -> np.ndarray:
        """All vectors folded to the least length."""
        result = np.empty((len(rows), LEAST), np.int32)
        for length in np.unique(self.length[rows]):
            same = self.length[rows] == length
            result[same] = self.folded(rows[same], length, LEAST)
        return result

    def reachable(self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether an overlap of this size makes two sets of these sizes similar enough."""
        return overlap * (100 + self.percent) >= self.percent * (a + b)

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the sums of coordinate minima allow the pairs (a, b)."""
        result = np.zeros(len(a), dtype=bool)
        kinds = self.length[a] << 32 | self.length[b]
        for kind in np.unique(kinds):
            rows, x, y = np.flatnonzero(kinds == kind), int(kind >> 32), int(kind & 0xFFFFFFFF)
            for part in np.split(rows, range(4096, len(rows), 4096)):
                to = min(x, y)
                overlap = np.minimum(self.folded(a[part], x, to), self.folded(b[part], y, to)).sum(axis=1)
                result[part] = self.reachable(overlap, self.sizes[a[part]], self.sizes[b[part]])
        return result


class FirstBlocks:
    """The first blocks of several classes, at most FIRST_BLOCKS each."""

    def __init__(self, blocks: pa.ChunkedArray):
        lists = blocks.combine_chunks()
        count = lists.value_lengths().to_numpy()
        self.numbers = np.full((len(lists), FIRST_BLOCKS), np.iinfo(np.int64).max)
        self.numbers[np.arange(FIRST_BLOCKS) < count[:, None]] = lists.flatten().to_numpy()

    def meet_before(self, block: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the classes of each pair (a, b) are known to share a block that comes before the given one."""
        result = np.zeros(len(a), dtype=bool)
        for at in range(0, len(a), 4096):
            part = slice(at, at + 4096)
            left, right = self.numbers[a[part]], self.numbers[b[part]]
            shared = (left[:, :, None] == right[:, None, :]).any(axis=2)
            result[part] = (shared & (left < block[part, None])).any(axis=1)
        return result


class CountTree:
    """R-tree over some of the points: leaves of similar ones, each with its largest count per coordinate."""

    def __init__(self, points: Points, rows: np.ndarray):
        counts = points.coarse(rows)
        order = np.lexsort((counts[:, 1], counts[:, 0], points.sizes[rows] // 8))
        self.points, self.rows, self.counts = points, rows[order], counts[order]
        starts = np.arange(0, len(rows), LEAF)
        sizes = points.sizes[self.rows]
        self.upper, self.least = np.maximum.reduceat(self.counts, starts, axis=0), np.minimum.reduceat(sizes, starts)

    def search(self, row: int, wanted: np.ndarray) -> np.ndarray:
        """Wanted points (a mask over all) whose sets may be similar to that of a point."""
        counts, size = self.points.coarse(np.array([row])), self.points.sizes[row]
        leaves = np.flatnonzero(self.points.reachable(np.minimum(self.upper, counts).sum(axis=1), size, self.least))
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(self.rows)]
        at = at[wanted[self.rows[at]]]
        bound = np.minimum(self.counts[at], counts).sum(axis=1)
        found = self.rows[at[self.points.reachable(bound, size, self.points.sizes[self.rows[at]])]]
        return found[self.points.may_link(np.full(len(found), row), found)]


def leader_cells(blocks: DataFrame) -> DataFrame:
    """Cells of about CELL classes (cell, side, block, class, label) for the comparison with leaders.

    About SHARED of the smallest classes of a larger block are in all its cells, so that its cells have leaders in common.
    """
    large = blocks.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > CELL)
    parts = F.ceil(F.coalesce("n", F.lit(1)) / CELL)
    # Classes are hashes, spread evenly over all 64-bit numbers.
    shared = F.col("class") < (2 * SHARED / F.col("n") - 1) * 2.0 ** 63
    part = F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod("class", parts))))
    dealt = blocks.join(large, "block", "left").select("block", "class", part.alias("part"))
    return dealt.select(F.xxhash64("block", "part").alias("cell"), F.lit(0).alias("side"), "block", "class", F.col("class").alias("label"))


def pair_cells(blocks: DataFrame) -> DataFrame:
    """Cells of at most about two times CELL classes in which all pairs of a block with different labels meet.

    blocks has the columns block, class and label. Blocks with one label are left out. A larger block is cut into parts,
    those of its most frequent label apart from the others, and every two parts share a cell unless both have that label.
    side: 0 for classes compared with each other, or 1 for those of one part and 2 for those of the other.
    """
    labels = blocks.groupBy("block", "label").agg(F.count("*").alias("n"))
    counts = labels.groupBy("block").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("kinds"))
    large = F.col("n") > CELL
    main = large & (F.col("label") == F.col("top.label"))
    rest = F.when(large, F.ceil((F.col("n") - F.col("top.n")) / CELL)).otherwise(1)
    mains = F.when(large, F.ceil(F.col("top.n") / CELL)).otherwise(0)
    part = F.when(main, rest + F.pmod("class", F.greatest(mains, F.lit(1)))).otherwise(F.pmod("class", rest))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.when(main, rest).otherwise(rest + mains) - 1))
    dealt = blocks.join(counts.where("kinds > 1"), "block").select("block", "class", "label", part.alias("part"), other.alias("other"))
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    return dealt.select(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                        side.alias("side"), "block", "class", "label")


def candidate_pairs(cells: DataFrame, percent: int, leaders_only: bool) -> DataFrame:
    """Pairs (a, b) of classes within a cell that the bound allows.

    cells has the columns cell, side, block, class, label, size, counts and first_blocks.

    leaders_only: the smallest class becomes leader and is paired with what its search finds; a class that LEADERS
    leaders have found takes no further part. Otherwise: all pairs with different labels.
    """

    def larger_cell(points: Points, rows: np.ndarray, side: np.ndarray, klass: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        seeking, sought = rows[side[rows] != 2], rows[side[rows] != 1]
        if not len(seeking) or not len(sought):
            return
        tree, open_ = CountTree(points, sought), np.zeros(len(klass), dtype=np.int64)
        open_[rows] = LEADERS
        for row in seeking[np.argsort(klass[seeking])]:
            if open_[row]:
                open_[row] = 0
                found = tree.search(row, open_ > 0 if leaders_only else (open_ > 0) & (labels != labels[row]))
                open_[found] -= leaders_only
                yield np.full(len(found), row), found

    def pairs_of(table: pa.Table) -> np.ndarray:
        cell, side, block, klass, sizes, labels = (table[c].to_numpy() for c in ("cell", "side", "block", "class", "size", "label"))
        points = Points(table["counts"].to_pylist(), sizes, percent)
        edges = np.r_[np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]), len(cell)]
        two = np.diff(edges) == 2
        a, b = edges[:-1][two], edges[:-1][two] + 1
        fine = points.may_link(a, b) & (leaders_only | (labels[a] != labels[b]))
        found = [(a[fine], b[fine])]
        for start, end in zip(edges[:-1][~two], edges[1:][~two]):
            found += larger_cell(points, np.arange(start, end), side, klass, labels)
        a, b = (np.concatenate(side) for side in zip(*found))
        here = ~FirstBlocks(table["first_blocks"]).meet_before(block[a], a, b)
        a, b = klass[a[here]], klass[b[here]]
        return np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            # The last cell of a batch may go on in the next one.
            stop = 0 if batch is None else int(np.searchsorted(batch.column(0).to_numpy(), batch.column(0)[-1].as_py()))
            if batch is not None and not stop and held:
                stop = 0 if held[-1].column(0)[-1] == batch.column(0)[0] else -1
            if batch is None or stop:
                ready = held + ([batch.slice(0, stop)] if stop > 0 else [])
                held = []
                if ready:
                    pairs = pairs_of(pa.Table.from_batches(ready))
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
            if batch is not None:
                held.append(batch.slice(max(stop, 0)))

    earlier = F.filter("first_blocks", lambda block: block < F.col("block")).alias("first_blocks")
    return cells.select("cell", "side", "block", "class", "size", "counts", earlier, "label").repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def wanted_texts(keys: DataFrame) -> np.ndarray:
    """Bit filter of fixed size over the 64-bit keys of a table; unlisted keys pass with a small chance."""
    place = F.pmod(F.col("key"), F.lit(1 << FILTER_BITS)) + 1
    parts = (keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in parts:
        held = np.frombuffer(bytes(row.bits), np.uint8)
        bits[(row.part - 1) * len(held):row.part * len(held)] = held
    return bits


def class_sets(docs: DataFrame, id_col: str, text_col: str, keys: DataFrame) -> DataFrame:
    """(class, members) for documents whose hashed id is among the keys: the sorted shingle hashes of a set, packed."""
    bits = wanted_texts(keys)
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << FILTER_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            at = batch.column(1).to_numpy()
            texts = batch.column(0).filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))
            for part in slices(texts):
                sets, borders = shingle_sets(Texts(texts.slice(*part)))
                classes = set_classes(sets, borders)
                new = [i for i, c in enumerate(classes.tolist()) if c not in seen and not seen.add(c)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(classes[new]), pa.array([sets[borders[i]:borders[i + 1]].tobytes() for i in new], pa.binary())],
                    names=["class", "members"])

    found = docs.select(F.col(text_col).alias("text"), place.alias("place")).mapInArrow(cut, "class long, members binary")
    return found.dropDuplicates(["class"])


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have an intersection of at least percent of their union."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = np.concatenate([a, b])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("class").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("members").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long")


def near_copy_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per input row: id, n_shingles and component, the smallest id that links of near-copies lead to.

    Two texts link when their sets of SHINGLE-word shingles have a Jaccard similarity of at least percent / 100. Null,
    empty and wordless texts have no shingles and are their own component. Rows that repeat an id are compared by their
    text like all others; a null id never names a component unless all its members lack an id.
    """
    signed = stored(signatures(docs, id_col, text_col))
    blocks = stored(shared_blocks(docs, text_col, percent, common_shingles(docs, text_col)))
    # A class has at most as many blocks as its text has shingles.
    met = blocks.groupBy("class").agg(F.slice(F.sort_array(F.collect_set("block")), 1, FIRST_BLOCKS).alias("first_blocks"))
    points = stored(signed.dropDuplicates(["class"]).join(met, "class"))

    def verified(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(points, "class")
        sets = class_sets(docs, id_col, text_col, named.select(F.xxhash64("id").alias("key")))
        return stored(spanning_forest(verified_links(pairs, stored(sets), percent)))

    pairs = stored(candidate_pairs(leader_cells(blocks).join(points, "class"), percent, leaders_only=True))
    links = verified(pairs)
    found = connected_components(links).withColumnRenamed("node", "class")
    labelled = blocks.join(found, "class", "left").withColumn("label", F.coalesce("label", "class"))
    others = candidate_pairs(pair_cells(labelled).join(points, "class"), percent, leaders_only=False)
    late = verified(stored(others.join(pairs, ["a", "b"], "left_anti")))
    if not late.isEmpty():
        found = connected_components(links.union(late)).withColumnRenamed("node", "class")

    full = signed.where("size > 0").groupBy("class").agg(F.min("id").alias("first"))
    labelled = full.join(found, "class", "left").withColumn("label", F.coalesce("label", "class"))
    linked = labelled.join(found.select("label").distinct(), "label", "left_semi")
    least = linked.groupBy("label").agg(F.min("first").alias("component"))
    named = labelled.join(least, "label", "left").select("class", F.coalesce("component", "first").alias("component"))
    with_words = signed.where("size > 0").join(named, "class").select("id", F.col("size").alias("n_shingles"), "component")
    return with_words.union(signed.where("size = 0").select("id", "size", "id"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    groups = near_copy_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
