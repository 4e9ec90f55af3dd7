"""Hard negatives against a plain version, and Strassen's products against direct ones."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordtally.llm.negatives import hard_negatives, strassen
from wordtally.llm.search import Best, beside, meetings

SCHEMA = "vec_id long, embedding array<double>, label string, rank int, score double"


def plain(rows, positives=5, negatives=3):
    """Anchors are ids divisible by 5; every score is compared with every other."""
    usable = {r[0]: ([int(np.floor(256 * x)) for x in r[1]], r[2]) for r in rows
              if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])}
    out = []
    for a, (vector, label) in usable.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in usable.items()
                        if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(5)
    rows = []
    for i in range(160):
        vector = rng.normal(1, 1, 8).round(1)
        rows.append((i, vector.tolist(), "abc"[int(rng.integers(3))], 1, 0.5))
    rows += [(200 + i, [1.0] * 8, "a" if i % 2 else "b", None, None) for i in range(20)]  # equal vectors, so equal scores
    rows += [(300, None, "a", 1, 1.0), (305, [1.0] * 7 + [None], "a", 1, 1.0), (310, [1.0] * 7 + [float("nan")], "b", 1, 1.0),
             (315, [float("inf")] * 8, "b", 1, 1.0), (320, [1.0] * 8, None, 1, 1.0), (None, [1.0] * 8, "a", 1, 1.0), (325, [], "a", 1, 1.0),
             (330, [2.0, 1.0], "a", 1, 1.0), (331, [2.0, 1.0], "a", 1, 1.0), (332, [1.0, 1.0], "b", 1, 1.0)]
    return rows + [(0, rows[0][1], rows[0][2], 2, 2.0)]  # a repeated row


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_negatives_equal_a_plain_version(spark, scale):
    rows = [(i, v and [x if x is None else x * scale for x in v], *rest) for i, v, *rest in made_up_rows()]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(vectors.where("vec_id % 5 = 0"), vectors)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_scores_beyond_64_bits_stay_at_the_limit(spark):
    vectors = spark.createDataFrame([(5, [1e9], "a", 1, 1.0), (6, [1e9], "a", 1, 1.0), (7, [100.0], "b", 1, 1.0)], SCHEMA)
    found = hard_negatives(vectors.where("vec_id = 5"), vectors, least=0)
    assert list(map(tuple, found.collect())) == [(5, 6, 1, 7, 2**63 - 1, 256 * 10**9 * 256 * 100)]


def test_no_rows_give_no_negatives(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(vectors, vectors).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 40), (101, 67, 129), (200, 35, 70)])
@pytest.mark.parametrize("most", [300, 2**28])
def test_products_are_exact(shape, most):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
    assert (strassen(a, b) == a @ b).all()
    assert (strassen(a.astype(object), b.astype(object)) == a @ b).all()


def test_blocks_are_copied_per_group_or_set_and_never_paired(spark):
    asked = spark.range(6).selectExpr("8 AS size", "id AS block", "id AS question")
    offered = spark.range(100, 140).selectExpr("8 AS size", "id AS block", "id AS answer")
    dealt = beside(asked, offered, ["size"], F.lit(1), groups=4).collect()
    assert len(dealt) == 6 * 4 + 40
    met = []

    def note(batches):
        for held, row in meetings(batches, ["size"]):
            met.append((len(held), row["answer"].as_py()))

    note(pa.RecordBatch.from_pylist([row.asDict()]) for row in sorted(dealt, key=lambda r: (r["group"], r["offered"])))
    assert sorted(met) == [(6, answer) for answer in range(100, 140)]


def test_best_keeps_exact_leaders_over_many_blocks():
    rng = np.random.default_rng(3)
    scores, ids = rng.integers(-9, 9, (5, 400)), rng.permutation(400)
    best = Best(5, 3)
    for at in range(0, 400, 50):
        best.offer(np.arange(5), scores[:, at : at + 50], ids[at : at + 50], np.full(5, -8), np.full(5, 4))
    for search in range(5):
        right = sorted((-s, i) for s, i in zip(scores[search].tolist(), ids.tolist(), strict=True) if -8 <= s <= 4)[:3]
        assert list(zip((-best.scores[search]).tolist(), best.ids[search].tolist(), strict=True)) == right
