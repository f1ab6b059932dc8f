"""Vector codes against a plain loop over made-up vectors."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tokenledger.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, of string"


def plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted(
        (i, [math.floor(4096 * x) for x in v], label)
        for i, v, label, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // parts
    cut = lambda v, p: tuple(v[p * width : (p + 1) * width])
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        away = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in book]
        return min(zip(away, range(len(book))))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            for e, members in groups.items():
                book[e] = tuple(sum(c) // len(members) for c in zip(*members))
    digest = hashlib.sha256(
        ",".join(str(x) for book in books for e in book for x in e).encode()
    ).hexdigest()
    coded, by_label = [], {}
    for i, v, label in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(parts)]
        error = sum(d for d, _ in found)
        by_label[label] = by_label.get(label, 0) + error
        coded.append((i, "".join(f"{e:02x}" for _, e in found), error, label))
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in coded)


def made_up(n, dims=16):
    rows = []
    for i in range(n):
        # Few distinct values, so that parts repeat and distances tie.
        v = [((i * (d + 3) + d * d) % 7 - 3) / 8 + (i % 5) / 4096 for d in range(dims)]
        rows.append((i * 3, v, None if i % 4 == 0 else i % 3, "clash"))
    return rows


@pytest.mark.parametrize("n", [1, 10, 300])
def test_codes_equal_a_plain_loop(spark, n):
    rows = made_up(n)
    rows += [(-1, None, 1, ""), (-2, [None] * 16, 1, ""), (-3, [float("nan")] * 16, None, "")]
    rows += [(-4, [float("inf")] + [0.0] * 15, 2, ""), rows[-4]]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_no_usable_vector_gives_no_rows(spark):
    empty = spark.createDataFrame([(1, None, 1, "")], SCHEMA)
    assert compress_vectors(empty).count() == 0
    assert compress_vectors(empty.where(F.lit(False))).count() == 0


def test_vectors_of_unequal_length_are_refused(spark):
    rows = [(1, [0.0] * 8, 1, ""), (2, [0.0] * 16, 1, "")]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame(rows, SCHEMA))
