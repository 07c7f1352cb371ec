"""Operators that compare documents or keep them in archives, against brute force and exact round trips."""

import base64
import hashlib
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest

from switchboard.llm import components, decontamination, near_copies, warc


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(rows):
    sets, parent = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("cell", [near_copies.CELL, 8])
def test_near_copy_groups_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(near_copies, "CELL", cell)
    monkeypatch.setattr(near_copies, "SHARED", cell // 4)
    draw = random.Random(1)
    bases = [[f"w{draw.randint(0, 400)}" for _ in range(draw.randint(1, 120))] for _ in range(25)]
    rows = [(-3, None), (-2, ""), (-1, " \n")]
    for i in range(500):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, len(words) // 15])):
            words[draw.randrange(len(words))] = draw.choice(["NEW", "other", f"q{draw.randint(0, 9)}"])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {row.id: (row.n_shingles, row.component) for row in near_copies.near_copy_components(docs).collect()}
    assert found == groups(rows)
    assert near_copies.near_copy_components(docs.limit(0)).count() == 0


def test_versions_of_a_text_meet_in_few_blocks(spark):
    draw = random.Random(6)
    base, texts = [f"w{i}" for i in range(400)], []
    for _ in range(40):
        words = list(base)
        for _ in range(8):
            words[draw.randrange(len(words))] = f"q{draw.getrandbits(40)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(text,) for text in texts + texts[:5] + ["", None]], "text string").repartition(3)
    rows = near_copies.shared_blocks(docs, "text", 75, []).collect()
    assert len(rows) == len(set(rows)) < 40 * 15
    blocks = {}
    for block, klass in rows:
        blocks.setdefault(block, set()).add(klass)
    assert len({klass for _, klass in rows}) == 40
    # All pairs of versions are similar enough to be linked, so each of them has to meet somewhere.
    assert len({frozenset((a, b)) for members in blocks.values() for a in members for b in members if a != b}) == 40 * 39 // 2


def test_count_vectors_survive_packing():
    draw = np.random.default_rng(3)
    sizes = np.array([1, 40, 90, 700, 64])
    vectors = [draw.integers(0, high, n).astype(np.uint8) for n, high in zip(near_copies.vector_lengths(sizes), (16, 4, 256, 3, 17))]
    vectors[4][0] = 16
    packed = [near_copies.packed_counts(v) for v in vectors]
    assert [len(v) // len(p) for v, p in zip(vectors, packed)] == [2, 2, 1, 2, 1]
    assert (near_copies.unpacked_counts(packed, near_copies.vector_lengths(sizes)) == np.concatenate(vectors)).all()
    assert (near_copies.unpacked_counts(packed[:2], near_copies.vector_lengths(sizes[:2])) == np.concatenate(vectors[:2])).all()


def test_spanning_forest_keeps_components_and_no_circle(spark):
    draw = random.Random(4)
    links = [(draw.randrange(40) + 100 * g, draw.randrange(40) + 100 * g) for g in range(5) for _ in range(400)]
    table = spark.createDataFrame(links, "a long, b long").coalesce(1)
    forest = components.spanning_forest(table)
    assert forest.count() == 5 * 39
    assert sorted(components.connected_components(forest).collect()) == sorted(components.connected_components(table).collect())


def test_large_blocks_are_compared_in_small_cells(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CELL", 50)
    monkeypatch.setattr(near_copies, "SHARED", 10)
    draw = random.Random(5)
    classes = [(1, draw.getrandbits(64) - 2 ** 63, 0 if i < 400 else i % 90) for i in range(600)]
    blocks = spark.createDataFrame(classes, "block long, class long, label long")
    assert near_copies.leader_cells(blocks).groupBy("cell").count().agg({"count": "max"}).first()[0] < 120
    cells, met = {}, set()
    for row in near_copies.pair_cells(blocks).collect():
        cells.setdefault(row.cell, []).append(row)
    assert max(map(len, cells.values())) < 200
    for rows in cells.values():
        met |= {frozenset((a["class"], b["class"])) for a in rows for b in rows if a.side != 2 and b.side != 1 and a.label != b.label}
    assert met == {frozenset((a, b)) for _, a, x in classes for _, b, y in classes if x != y}


def test_edited_copies_of_test_items_are_found(spark):
    draw = random.Random(2)
    words = lambda n: [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    items = [(i, " ".join(words(30))) for i in range(20)] + [(98, None), (99, "")]
    docs, leaked = [(-1, None), (-2, "")], set()
    for i in range(200):
        text = words(120)
        if i % 4 == 0:
            copy = items[i % 20][1].upper().split()
            copy[5], copy[17] = "changed", "edited"
            del copy[11]
            text[40:40] = copy
            leaked.add((i, i % 20))
        docs.append((i, " ".join(text)))
    found = decontamination.contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.id, row.item) for row in found.collect()} == leaked


def alignment(item, text):
    """Smith-Waterman score by its definition, over that of a full copy."""
    score = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (2 if a == b else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
    return max(map(max, score)) / (2 * len(item))


def test_alignment_matches_its_definition_and_its_bound_loses_nothing():
    draw = random.Random(8)
    pairs = [tuple(np.array(draw.choices(range(2, wide + 2), k=draw.randint(3, 25)), np.uint64) for _ in "ab") for wide in (3, 9, 40) for _ in range(80)]
    expected = [alignment(*map(list, pair)) for pair in pairs]
    assert decontamination.alignment_scores(pairs).tolist() == expected
    near = decontamination.may_reach(pairs, 0.4)
    assert 0 < near.sum() < len(pairs) and all(near[i] for i, score in enumerate(expected) if score >= 0.4)


def test_a_common_phrase_needs_no_alignment():
    items = decontamination.TestItems([(i, " ".join(f"i{i}x{k}" for k in range(12)) + " one of the") for i in range(50)])
    texts = decontamination.Texts(pa.array([" ".join(f"d{i}x{k}" for k in range(20)) + " one of the rest" for i in range(20)]))
    pairs = [(items.words[items.edges[i]:items.edges[i + 1]], words) for _, i, _, words in items.places(texts)]
    assert len(pairs) == 1000 and not decontamination.may_reach(pairs, 0.4).any()


def test_an_edited_copy_is_found_beside_many_exact_ones(spark):
    item = [f"w{i}" for i in range(30)]
    edited = list(item)
    for at in (3, 9, 15, 21, 27):
        edited[at] = f"changed{at}"
    docs = [(i, " ".join(item)) for i in range(10)] + [(10, " ".join(["before", *edited, "after"])), (11, "w1 w2 w3 and no more")]
    found = decontamination.contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {row.id: row.score for row in found.collect()} == {**dict.fromkeys(range(10), 1.0), 10: 0.75}


def test_archives_return_every_payload(spark, tmp_path):
    draw = random.Random(4)
    parts = ["\r\n", "\r", "\n", "a", "é", "\r\n\r\n", "WARC/1.1"]
    pages = [(i, "http://x" if i % 9 else None, "".join(draw.choices(parts, k=draw.randint(0, 40))) if i % 50 else None) for i in range(600)]
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), path, chunk_bytes=16)
    chunks = {}
    for row in sorted(warc.read_archives(spark, path).collect(), key=lambda row: row.chunk):
        chunks.setdefault(int(row.record_id), []).append(row)
    first = {}
    for i, _, html in pages:
        payload, last = (html or "").encode(), chunks[i][-1]
        origin = first.setdefault(payload, i)
        assert last.last and last.payload_bytes == len(payload)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert last.refers_to == (None if origin == i else str(origin))
        assert origin != i or b"".join(bytes(row.payload) for row in chunks[i]) == payload
