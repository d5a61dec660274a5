"""Vector codes, against Lloyd's rounds that compare every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.covertree import CoverTree
from ledgerlens.llm.vectorcodes import vector_codes, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain(rows: list[tuple], parts: int, entries: int) -> tuple[list[tuple], np.ndarray]:
    kept = sorted((row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])), key=lambda r: r[:2])
    points = np.floor(np.array([row[1] for row in kept], np.float32).astype(float) * 256).astype(int).reshape(len(kept), parts, -1)
    first = list({row[0]: i for i, row in reversed(list(enumerate(kept)))}.items())
    books = points[[i for _, i in sorted(first)][:entries]].transpose(1, 0, 2).copy()
    squares = lambda: np.square(points[:, :, None] - books).sum(axis=3)
    for _ in range(2):
        nearest = squares().argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]):
            if (nearest[:, part] == entry).any():
                books[part, entry] = points[nearest[:, part] == entry, part].sum(axis=0) // (nearest[:, part] == entry).sum()
    codes, errors = squares().argmin(axis=2), squares().min(axis=2).sum(axis=1)
    labels = [row[2] for row in kept]
    total = {label: int(sum(e for e, other in zip(errors, labels) if other == label)) for label in labels}
    return sorted((row[0], bytes(code.tolist()).hex(), int(e), total[row[2]]) for row, code, e in zip(kept, codes, errors)), books


def test_codes_equal_a_plain_version(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=8).round(1).tolist(), None if i % 7 == 0 else i % 3, "x", 1) for i in range(5, 300)]
    rows += [(i, rows[0][1], 1, "x", 1) for i in range(300, 400)]  # a very common vector
    rows += [rows[9], rows[9], (0, None, 1, "x", 1), (1, [1.0, None] * 4, 1, "x", 1), (2, [float("nan")] * 8, 1, "x", 1), (3, [float("inf")] * 8, 1, "x", 1), (4, [], 1, "x", 1)]
    codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=10, block=64)
    found = sorted((r.vec_id, bytes(r.code).hex(), r.error, r.label_error) for r in with_label_errors(codes).collect())
    expected, expected_books = plain(rows, 4, 10)
    assert found == expected
    assert (books == expected_books).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x", 1)]])
def test_nothing_to_code_gives_an_empty_result(spark, rows):
    codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA))
    assert with_label_errors(codes).collect() == [] and books.size == 0


def test_a_length_that_cannot_be_parted_is_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark.createDataFrame([(1, [1.0] * 5, 1, "x", 1)], SCHEMA), parts=4)


def test_subtrees_go_to_the_entry_nearest_to_each_of_their_points():
    random = np.random.default_rng(4)
    for _ in range(100):
        points = random.integers(-20, 20, size=(random.integers(1, 300), random.integers(1, 5)))
        entries = points[:5] if random.random() < 0.3 else random.integers(-30, 30, size=(random.integers(1, 20), points.shape[1]))
        squares = np.square(points[:, None] - entries).sum(axis=2)
        codes, errors = CoverTree(points).assigned(entries)
        assert (codes == squares.argmin(axis=1)).all() and (errors == squares.min(axis=1)).all()
