"""Vector codes against plain Lloyd rounds over all entries, on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from tests.conftest import table_dir
from turnout.llm import queries
from turnout.llm.vector_codes import Codebooks, compress_vectors, nearest


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes by comparing every part with its whole codebook each round; rows are (id, vector), in order of id."""
    cut = [[[math.floor(4096 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    chosen = lambda: [[min((gap(c[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)] for c in cut]
    for _ in range(rounds):
        picks = chosen()
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [c[p] for c, k in zip(cut, picks) if k[p][1] == i]
                if mine:
                    books[p][i] = [sum(x) // len(mine) for x in zip(*mine)]
    return {r[0]: ([k[1] for k in pick], sum(k[0] for k in pick)) for r, pick in zip(rows, chosen())}, books


def test_codes_equal_plain_rounds(spark):
    rng = random.Random(3)
    coarse = [[rng.randrange(-3, 4) / 4 for _ in range(16)] for _ in range(90)]  # few values, so distances often tie
    rows = [(i * 3, v, i % 4 or None) for i, v in enumerate([*coarse, coarse[0], coarse[0]])]
    odd = [(1, None, 1), (2, [0.5] * 15 + [None], 1), (4, [math.nan] * 16, 1), (5, [math.inf] + [0.0] * 15, 2)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, id int, entry string").repartition(4)
    codes, books = compress_vectors(table, "embedding", "vec_id", keep=("label", "entry"))
    want, plain_books = plain_codes([r[:2] for r in rows])
    found = codes.collect()
    assert {r["vec_id"]: (r[3], sum(r["distance"])) for r in found} == want
    assert books.tolist() == plain_books
    assert codes.columns == ["vec_id", "label", "entry", "entry", "distance"] and {r[2] for r in found} == {"x"}


def test_only_moved_entries_are_compared_where_the_own_one_stayed():
    values = np.array([[[10]], [[0]]])
    books = Codebooks(np.array([[[0], [9], [10]]]), np.array([[False, True, False]]))
    entry, distance = nearest(values, books, np.array([[0], [1]]), np.array([[100], [5]]))
    # The first part would be nearest to entry 2, had it been compared; the second looks at all entries.
    assert entry.tolist() == [[1], [0]] and distance.tolist() == [[1], [0]]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 8), (2, [0.0] * 8)], "vec_id long, embedding array<float>")
    codes, books = compress_vectors(table, "embedding", "vec_id")
    assert {r["vec_id"]: (r["entry"], r["distance"]) for r in codes.collect()} == {1: ([0] * 8, [0] * 8), 2: ([1] * 8, [0] * 8)}
    codes, books = compress_vectors(table.filter("vec_id > 5"), "embedding", "vec_id")
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 9)], table.schema), "embedding", "vec_id")


def test_stored_embeddings_column_by_column(spark):
    base = table_dir("odd")
    stored = spark.read.parquet(f"{base}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [(r["vec_id"], r["embedding"]) for r in stored if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    codes, books = plain_codes(rows)
    label, of_label = {r["vec_id"]: r["label"] for r in stored}, {}
    for i, (_, error) in codes.items():
        of_label[label[i]] = of_label.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = {(i, "".join(f"{e:02x}" for e in entry), error, of_label[label[i]], digest) for i, (entry, error) in codes.items()}
    assert {tuple(r) for r in queries.compressed_vectors(spark, base).collect()} == want
