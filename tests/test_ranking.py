"""Product standing against a directly solved network."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.operators.ranking import co_purchase_rank, network_scores
from tests.conftest import dump_frame


def solved(n, links):
    """Scores of nodes 0..n-1 by solving the linear equations."""
    follow = np.zeros((n, n))
    for a in range(n):
        to = [b for x, b in links if x == a]
        follow[:, a] = 1 / n if not to else 0
        for b in to:
            follow[b, a] = 1 / len(to)
    return np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))


@pytest.mark.parametrize("shape", ["random", "hub", "two-cycle", "no links"])
def test_scores_equal_the_solved_equations(spark, shape):
    rng, n = np.random.default_rng(3), 80
    links = {
        "random": {(int(a), int(b)) for a, b in rng.integers(0, n, (200, 2)) if a != b and a % 5},
        "hub": {(a, 0) for a in range(1, n)} | {(0, 1)},
        "two-cycle": {(0, 1), (1, 0), (2, 0), (3, 4), (4, 5), (5, 6), (6, 7), (7, 3), (8, 3)},
        "no links": set(),
    }[shape]
    nodes = spark.range(n).selectExpr("cast(id as string) as node")
    table = spark.createDataFrame([(str(a), str(b)) for a, b in links], "node string, to string")
    got = {int(r.node): r.score for r in network_scores(nodes, table).collect()}
    want = solved(n, links)
    assert sum(got.values()) == pytest.approx(1)
    assert [got[i] for i in range(n)] == pytest.approx(want.tolist(), rel=0.001)


def test_links_of_the_dump(spark):
    # Made-up records: repeated links, a self-link, an unknown product, a record without a title, a later copy of p1.
    records = [("p1", "A", "p2 p2 p1 zz"), ("p2", "B", "p3"), ("p3", "C", ""), ("p4", "", "p3"), ("p1", "A2", "p3"), ("P1", "other case", "p1")]
    text = "\n".join(f"Id: {i}\nASIN: {a}\ntitle: {t}\nsimilar: 9  {s}\n" for i, (a, t, s) in enumerate(records))
    got = {r.asin: (r.n_pointing, r.score) for r in co_purchase_rank(dump_frame(spark, text)).collect()}
    names = ["p1", "p2", "p3", "P1"]
    want = solved(4, {(0, 1), (0, 2), (1, 2), (3, 0)})
    assert {a: n for a, (n, _) in got.items()} == {"p1": 1, "p2": 1, "p3": 2, "P1": 0}
    assert [got[a][1] for a in names] == pytest.approx(want.tolist(), rel=0.001)
