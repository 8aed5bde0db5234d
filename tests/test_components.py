"""Connected components on long chains, stars and odd edges."""

import random

from dockflow.operators.components import connected_components
from dockflow.operators.merge import merge_step, standing, station_history
from dockflow.sources import schemas


def test_chain_star_and_odd_edges(spark):
    ids = random.Random(1).sample(range(1000, 9000), 200)
    edges = [*zip(ids, ids[1:]), *[(7, k) for k in range(8, 60)], (5, 5), (None, 3), (8, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: min(ids) for i in ids}, **{k: 7 for k in range(7, 60)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_relocation_chain_equals_repeated_merge_steps(spark):
    """Made-up stations that each take over the next one's point."""
    stored = spark.createDataFrame([("s0", "n", 1.0, 0.0, 5, 1, 0)], schemas.STATIONS_INFO)
    docs = [[(f"s{k}", "n", 1.0, float(k // 2), 5, 10 + k, 0), (f"s{k}", "n", 1.0, float(k // 2 + 1), 5, 10 + k, 1)]
            for k in range(1, 9)]
    frame = spark.createDataFrame([r for d in docs for r in d], schemas.STATIONS_INFO)
    step = stored
    for d in docs:
        step = merge_step(step, spark.createDataFrame(d, schemas.STATIONS_INFO)).checkpoint()
    found = standing(station_history(stored, frame))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, step.select(*found.columns).collect()))
