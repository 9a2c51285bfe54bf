import numpy as np

from chatlens.llm.common import connected_components, key_filter


def plain_components(edges):
    group = {node: node for pair in edges for node in pair}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_are_the_same_by_every_way(spark):
    random = np.random.default_rng(1)
    edges = [*[(k, k + 1) for k in range(100, 130)], *[(200, k) for k in range(201, 260)],
             *[tuple(map(int, random.integers(0, 90, 2))) for _ in range(60)], (7, 7), (3, 5), (3, 5)]
    frame = spark.createDataFrame(edges, "left long, right long")
    wanted = plain_components([e for e in edges if e[0] != e[1]])
    for options in ({}, {"native": True}, {"edges_per_task": 40}):
        assert {r.node: r.component for r in connected_components(frame, **options).collect()} == wanted, options


def test_no_edges_give_no_components(spark):
    none = spark.createDataFrame([], "left long, right long")
    assert connected_components(none).count() == 0
    assert connected_components(none, native=True).count() == 0


def test_key_filter_passes_every_key(spark):
    keys = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 500)
    passes = key_filter(spark.createDataFrame([(int(k),) for k in keys], "k long"), "k").value
    assert passes(keys).all()
    assert passes(np.arange(100_000)).mean() < 0.01
