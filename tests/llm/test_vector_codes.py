"""Vector codes against Lloyd's algorithm written out over all vectors, and the laws of the trees."""

import numpy as np
import pytest

from tickerlake.llm.vector_codes import CoverTrees, compress_vectors, integer_parts

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def lloyd(vectors, entries, rounds, parts=8, scale=4096):
    """Codes, errors and codebooks by comparing every vector with every entry."""
    data = integer_parts(np.array(vectors), scale, parts)
    books = data[:, :entries].copy()
    for k in range(rounds + 1):
        gaps = np.square(data[:, :, None] - books[:, None]).sum(axis=3)
        codes = gaps.argmin(axis=2)
        if k < rounds:
            for p, e in np.ndindex(books.shape[:2]):
                mine = data[p][codes[p] == e]
                if len(mine):
                    books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    return codes.T, gaps.min(axis=2).sum(axis=0), books


def made_up_vectors(n, seed=1, width=64):
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.3, (12, width))
    out = centres[draw.integers(0, 12, n)] + draw.normal(0, draw.choice([0.001, 0.1], (n, 1)), (n, width))
    out[n // 2:n // 2 + n // 4] = out[0]
    return out.astype(np.float32)


def test_codes_equal_plain_lloyd(spark):
    vectors = made_up_vectors(3000)
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64, [0.1] * 8]
    df = spark.createDataFrame(rows + [(-5 + 7000 * (i % 2 + 1), v, 1, "x") for i, v in enumerate(odd)], SCHEMA).repartition(5)
    codes, books = compress_vectors(df)
    want_codes, want_errors, want_books = lloyd(vectors, 16, 6)
    got = sorted(codes.collect(), key=lambda r: r.vec_id)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert (books == want_books).all()
    assert [r.vec_id for r in got] == list(range(3000))
    assert [list(r.code) for r in got] == want_codes.tolist()
    assert [r.error for r in got] == want_errors.tolist()


def test_few_repeated_and_missing_vectors(spark):
    rows = [(2, [1.0, 2.0, 3.0], 1, None), (2, [1.0, 2.0, 3.0], 1, None), (None, [0.0, 0.0, 0.0], None, None)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, rounds=2)
    assert books.shape == (2, 3, 2) and sorted(map(repr, codes.select("vec_id", "error").collect())) == [
        "Row(vec_id=2, error=0)", "Row(vec_id=2, error=0)", "Row(vec_id=None, error=0)"]
    empty, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).limit(0))
    assert empty.collect() == [] and books.shape[1] == 0
    with pytest.raises(ValueError):
        compress_vectors(empty, entries=300)


def test_trees_cover_their_points_and_settle_most_of_them_whole():
    data = integer_parts(made_up_vectors(2000, seed=3), 4096, 8)
    trees = CoverTrees.of(data.copy())
    assert (trees.points == data.reshape(-1, 8)[trees.order]).all()
    for lo, hi, radius, child, n in zip(trees.lo, trees.hi, trees.radius, trees.child, trees.children):
        gaps = np.sqrt(np.square(trees.points[lo:hi].astype(np.int64) - trees.points[lo]).sum(axis=1))
        assert gaps.max() == pytest.approx(radius)
        if n:
            assert trees.lo[child] == lo and trees.hi[child + n - 1] == hi and trees.radius[child:child + n].max() <= radius / 2 + 1e-9
    lo, hi, _ = trees.assign(data[:, :16])
    assert (hi - lo).sum() == 16000 and len(lo) < 12000
