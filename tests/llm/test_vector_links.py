"""Links between vectors against the cosines of all pairs."""

import numpy as np
import pytest

from tidepool.llm import vector_links
from tidepool.llm.vector_links import Grid, least_shared, link_vectors


def all_pairs(vectors, cosine=0.95):
    """Links and smallest reachable id of each vector, from a full matrix; ``None`` stands for one without a direction."""
    ids = sorted(k for k, x in vectors.items() if x is not None)
    unit = {k: np.array(vectors[k], float) / np.linalg.norm(vectors[k]) for k in ids}
    near = {a: {b for b in ids if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= cosine} for a in ids}
    group, out = {}, {}
    for a in ids:
        waiting = [a]
        while waiting:
            b = waiting.pop()
            if b not in group:
                group[b] = a
                waiting += near[b]
    for k in vectors:
        out[k] = (len(near.get(k, ())), group.get(k, k))
    return out


def made_up_vectors(groups, alone=300, size=32):
    """Groups of vectors (members, spread, the same in all components) and vectors that stand alone."""
    draw = np.random.default_rng(4)
    rows = [draw.standard_normal(size) for _ in range(alone)]
    for members, spread in groups:
        centre = draw.standard_normal(size)
        centre /= np.linalg.norm(centre)
        rows += [centre + draw.standard_normal(size) * spread / np.sqrt(size) for _ in range(members)]
    order = draw.permutation(len(rows))
    return {int(i) + 10: np.float32(rows[i] * draw.uniform(0.1, 9)).tolist() for i in order}


def found_links(spark, vectors, kind="float", **options):
    rows = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], f"vec_id long, embedding array<{kind}>, cell string")
    return {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(rows, **options).collect()}


@pytest.mark.parametrize("room_rows", [2048, 50])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, room_rows):
    # Tight groups, one that is as wide as a link, and one whose members are partly linked.
    monkeypatch.setattr(vector_links, "ROOM_ROWS", room_rows)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 100)
    vectors = made_up_vectors([(200, 0.05), (150, 0.16), (150, 0.24), (40, 0.2), (2, 0.01), (2, 0.1)])
    found, right = found_links(spark, vectors, recall=0.99999), all_pairs(vectors)
    assert sum(n for n, _ in found.values()) >= 0.999 * sum(n for n, _ in right.values())
    assert all(found[k][0] <= right[k][0] for k in right)
    assert sum(found[k] == right[k] for k in right) >= 0.95 * len(right)


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 0.0, 0.0]
    vectors = {1: one, 2: None, 3: [0.0] * 3, 4: [1.0, None, 0.0], 5: [float("nan"), 1.0, 1.0], 6: [float("inf"), 0.0, 0.0], 7: [5.0, 0.0, 0.0], 8: [1.0, 0.0], 9: [], 10: [-1.0, 0.0, 0.0]}
    for kind in ("float", "double"):
        assert found_links(spark, vectors, kind) == {k: (1, 1) if k in (1, 7) else (0, k) for k in vectors}
    rows = spark.createDataFrame([(3, one), (3, one), (None, one), (5, one)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, link_vectors(rows).collect()), key=str) == [(3, 2, 3), (3, 2, 3), (5, 2, 3), (None, 0, None)]


def test_empty_table(spark):
    assert found_links(spark, {}) == {}


def test_windows_and_cells_keep_the_asked_share_of_pairs():
    a, b = np.random.default_rng(2).standard_normal((2, 20_000, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    lines = vector_links.directions(48, vector_links.PROJECTIONS)
    shared = (np.abs((a - b) @ lines) <= vector_links.HALF_WINDOW * np.sqrt(0.1)).sum(axis=1)
    assert (shared >= least_shared()).mean() > 0.999
    for rows in (100, 50_000, 5_000_000):
        grid = Grid.fit(rows, 0.95, 0.99)
        assert (grid.cells(a[:4000]) == grid.cells(b[:4000])).any(axis=1).mean() > 0.98
