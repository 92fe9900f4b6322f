"""Vector operators against plain versions that look at every pair, on invented vectors."""

import hashlib

import numpy as np
import pytest

from shoplake.llm import hard_negatives as mining
from shoplake.llm.clustering import cluster_vectors
from shoplake.llm.hard_negatives import hard_negatives, pairs_above

SCHEMA = "vec_id long, label int, embedding array<float>, score int, cluster string"


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, equal ones, and rows that lack something."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    out = []
    for i in range(900):
        v = centres[i % 6 if i % 3 else 0] + draw.normal(scale=0.4, size=8)
        out.append((i, i % 4 if i % 5 else 0, (v / np.linalg.norm(v)).astype(np.float32).tolist()))
    out += [(1000 + i, i % 4, out[7][2]) for i in range(40)]            # one vector many times
    out += [(2000 + i, 1, [0.0] * 8) for i in range(3)]
    out += [out[100], out[100], (100, 2, out[3][2])]                     # repeated rows and ids
    out += [(3000, 1, None), (3001, 1, [1.0] * 7 + [None]), (3002, 1, [float("nan")] + [0.5] * 7),
            (3003, 1, [float("inf")] + [0.5] * 7), (3004, 2, [0.5] * 7), (3005, 2, []), (3006, None, [0.3] * 8), (None, 1, [0.3] * 8)]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, 5, "clash") for r in rows], SCHEMA).repartition(5)


def integers(vector, scale):
    return np.floor(np.array(vector, dtype=float) * scale).astype(int)


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def expected_negatives(rows, is_anchor, need=5, percent=80):
    kept = [(i, label, np.pad(integers(v, 256), (0, 8 - len(v)))) for i, label, v in rows if i is not None and label is not None and usable(v)]
    out = []
    for i, label, vector in kept:
        if not is_anchor(i):
            continue
        scored = sorted(((int(-(v @ vector)), j, m) for j, m, v in kept if j != i), key=lambda r: r[:2])
        for p, positive, _ in [r for r in scored if r[2] == label][:need]:
            near = [(-n, j) for n, j, m in scored if m != label and percent * -p <= 100 * -n <= 100 * -p][:need]
            out += [(i, positive, rank, j, -p, n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("settings", [{}, {"ANCHORS_PER_PASS": 7, "SAMPLE_ROWS": 20, "TILE": 3, "BLOCK": 50, "EXTRA": 1}])
def test_hard_negatives_match_all_pairs(vectors, rows, settings, monkeypatch):
    for name, value in settings.items():
        monkeypatch.setattr(mining, name, value)
    got = hard_negatives(vectors, vectors.filter("vec_id % 50 = 0 or vec_id = 2001"))
    expected = expected_negatives(rows, lambda i: i % 50 == 0 or i == 2001)
    assert sorted(map(tuple, got.collect())) == expected
    assert {r[0] for r in expected} >= {0, 100, 2000}


def test_pairs_above_leave_nothing_out():
    draw = np.random.default_rng(1)
    rows = np.floor(draw.normal(size=(300, 16)) * draw.uniform(1, 60, size=16)).astype(np.int64)
    anchors, score = rows[:20], rows[:20] @ rows.T
    least = np.sort(score, axis=1)[:, -12]
    a, b, found = pairs_above(anchors, least, rows)
    assert sorted(zip(a, b, found)) == [(i, j, score[i, j]) for i in range(20) for j in range(300) if score[i, j] >= least[i]]


def expected_clusters(rows, clusters, rounds):
    kept = [(i, integers(v, 64)) for i, _, v in rows if usable(v) and len(v) == 8]
    data = np.array([v for _, v in kept])
    names = [hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest() for i, _ in kept]
    centres = data[sorted(range(len(kept)), key=lambda i: (names[i], data[i].tolist()))[:clusters]]
    for left in range(rounds, -1, -1):
        distance = ((data[:, None] - centres) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if left:
            centres = np.array([data[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centres)])
    distance = distance.min(axis=1)
    return sorted(((-1 if i is None else i, int(k), int(d), int(distance[near == k].sum()), int(distance.sum()),
                    hashlib.sha256(",".join(map(str, centres[k].tolist())).encode()).hexdigest())
                   for (i, _), k, d in zip(kept, near, distance)))


@pytest.mark.parametrize("clusters, rounds", [(16, 3), (40, 8), (1, 2), (5000, 1)])
def test_clusters_match_full_comparison(vectors, rows, clusters, rounds):
    got = cluster_vectors(vectors, clusters=clusters, rounds=rounds, dimensions=8).fillna(-1, ["vec_id"])
    assert sorted(map(tuple, got.collect())) == expected_clusters(rows, clusters, rounds)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(1, 1, None, 1, ""), (None, None, [], 1, "")], SCHEMA)
    for df in (none, odd):
        assert cluster_vectors(df).collect() == []
        assert hard_negatives(df, df).collect() == []
