"""Packing by length patterns: every id in one piece, and no padding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tokenledger.llm.pattern_packing import least_squares, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length int, place string"


def check_packing(spark, docs, capacity):
    rows = spark.createDataFrame([(*d, 0, "clash") for d in docs], SCHEMA).repartition(3)
    pieces = pack_documents(rows, FILE, 2, capacity).toPandas()
    plain = Tokenizer.from_file(FILE)
    ids = {
        i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        for i, t in docs
    }
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["length"].sum() == len(ids[doc_id]) == own["doc_tokens"].iloc[0]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"]):
            assert zlib.crc32(ids[doc_id][start : start + length].tobytes()) == crc
    assert set(pieces["doc_id"]) == set(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        used = int(sequence["length"].sum())
        assert used == capacity or (used < capacity and used & (used - 1) == 0)
    return pieces


@pytest.mark.parametrize("capacity", [64, 256, 4096])
def test_sequences_have_no_padding(spark, capacity):
    docs = [(1, None), (2, ""), (3, "word " * 9000), (4, "<|endoftext|> Été\n\n ok"), (5, "a" * 4000)]
    docs += [(10 + i, "one two. " * (i * i % 90)) for i in range(400)]
    pieces = check_packing(spark, docs, capacity)
    if capacity == 256:
        cut = pieces.groupby("doc_id").size().gt(1) & pieces.groupby("doc_id")["doc_tokens"].max().le(256)
        assert cut.mean() < 0.5  # most documents stay whole


def test_equal_lengths_that_never_fill_a_sequence(spark):
    check_packing(spark, [(i, "same " * 170) for i in range(50)], 256)


def test_an_empty_table_gives_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_least_squares_are_not_negative_and_cannot_be_improved():
    rng = np.random.default_rng(5)
    for _ in range(20):
        a, b = rng.integers(0, 3, (8, 30)).astype(float), rng.integers(0, 99, 8).astype(float)
        x = least_squares(a, b)
        slope = a.T @ (b - a @ x)
        assert (x >= 0).all() and slope.max() < 1e-6 and np.abs(slope[x > 0]).max(initial=0) < 1e-6
