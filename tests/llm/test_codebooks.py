"""Vector codes against a direct computation, on small vectors made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from saleslake.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def direct(rows):
    """(vec_id, code, error, label_error, codebooks_sha256) of all complete vectors."""
    kept = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    values = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 4096).astype(np.int64)
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:16]
    parts = np.split(values, 8, axis=1)
    books = [p[first] for p in parts]

    def assign(part, book):
        distances = ((part[:, None] - book[None]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(6):
        for part, book in zip(parts, books):
            own, _ = assign(part, book)
            for entry in set(own):
                book[entry] = part[own == entry].sum(0) // (own == entry).sum()
    found = [assign(part, book) for part, book in zip(parts, books)]
    errors = sum(d for _, d in found)
    by_label = {r[2]: sum(int(e) for q, e in zip(kept, errors) if q[2] == r[2]) for r in kept}
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return [(r[0], "".join(f"{own[k]:02x}" for own, _ in found), int(errors[k]), by_label[r[2]], digest) for k, r in enumerate(kept)]


def encoded(spark, rows):
    out = codebooks.encode(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return [tuple(r) for r in out.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()]


def test_codes_equal_a_direct_computation(spark):
    pick = random.Random(3)
    centres = [[pick.uniform(-1, 1) for _ in range(16)] for _ in range(5)]
    rows = [(k, [x + pick.gauss(0, 0.01 if k % 2 else 0.3) for x in pick.choice(centres)], pick.choice([None, 1, 2]), "x") for k in range(900)]
    rows += [(k, rows[40][1], 1, None) for k in range(900, 1400)]  # one very common vector
    rows += [(2000, None, 1, "x"), (2001, [], 1, "x"), (2002, [None] * 16, 1, "x"), (2003, [float("nan")] * 16, 1, "x"), (2004, [float("inf")] * 16, None, "x")]
    rows += rows[700:705]
    assert sorted(encoded(spark, rows)) == sorted(direct(rows))


def test_fewer_vectors_than_entries_and_equal_first_vectors(spark):
    rows = [(k, [0.5] * 8 if k < 3 else [k / 7] * 8, None, None) for k in range(6)]
    assert sorted(encoded(spark, rows)) == sorted(direct(rows))


def test_no_vectors_give_no_rows(spark):
    assert encoded(spark, []) == []


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="one length"):
        encoded(spark, [(1, [0.1] * 8, 1, "x"), (2, [0.1] * 8, 1, "x"), (3, [0.1] * 12, 1, "x")])


def test_tree_walk_equals_comparing_all_pairs():
    pick = np.random.default_rng(5)
    for n in (1, 31, 33, 1000):
        values = pick.integers(-3, 4, (n, 3)) + 50 * pick.integers(0, 3, (n, 1))
        entries = pick.integers(-3, 150, (7, 3))
        tree = codebooks.plant(values)
        found, counts, sums = codebooks.nearest(tree, entries)
        expected = ((values[:, None] - entries[None]) ** 2).sum(2).argmin(1)
        assert (found == expected[tree.order]).all()
        assert (counts == np.bincount(expected, minlength=7)).all()
        assert all((sums[e] == values[expected == e].sum(0)).all() for e in range(7))
