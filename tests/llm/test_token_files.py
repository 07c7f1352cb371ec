"""Packed token files against the tokenizers library and exact round trips."""

import os
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from switchboard.llm.token_files import LibraryEncoder, pack, read_token_files, token_range, unpack, write_token_files
from switchboard.session import shared_dir

END = 2


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    for count in (0, 1, 63, 64, 1001):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count)
        packed = pack(ids, bits)
        assert len(packed) == -(-count * bits // 8)
        assert (unpack(packed, count, bits) == ids).all()
    with pytest.raises(ValueError):
        pack(np.array([1 << bits]), bits)


def test_files_hold_the_library_s_ids_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = ["It's  a test.\n\nNaïve 漢字 123", None, "", " ", "<|endoftext|>x", "one two " * 3000, "a" * 500, "a" * 500]
    rows = [(i * 7 % 40, text, i) for i, text in enumerate(texts * 5)] + [(None, "no id", 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    out, model = f"{shared_dir(spark)}/{uuid.uuid4().hex}", tokenizer.to_str()
    write_token_files(docs, out, lambda: LibraryEncoder(model), tokenizer.get_vocab_size(), END, block=128)
    found = read_token_files(spark, out).orderBy("start").collect()
    assert [row.id for row in found] == sorted((row[0] for row in rows), key=lambda i: -1 if i is None else i)
    known, at = {row[0]: row[1] for row in rows if row[0] is not None}, 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4")
        assert (row.start, row.n_tokens) == (at, len(ids))
        if row.id is not None:
            assert ids.tolist() == [*tokenizer.encode(known[row.id] or "", add_special_tokens=False).ids, END]
        at += len(ids)
    everything = np.concatenate([np.frombuffer(row.ids, "<u4") for row in found])
    for start, stop in ((0, at), (100, 130), (at - 5, at + 9), (7, 7), (127, 128), (5000, 12001)):
        assert (token_range(out, start, stop) == everything[start:stop]).all()


def test_empty_table(spark):
    out = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), out, lambda: None, 50257, END)
    assert read_token_files(spark, out).count() == 0
    assert len(token_range(out, 0, 10)) == 0
