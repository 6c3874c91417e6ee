import random

from panelwright.operators.components import connected_components
from panelwright.operators.identity import system_identity_components


def test_long_chain_and_star(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 1000)
    edges = list(zip(names, names[1:])) + [(20_000, 20_001 + i) for i in range(300)] + [(5, None), (30_000, 30_000)]
    rng.shuffle(edges)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {n: min(names) for n in names} | {20_000 + i: 20_000 for i in range(301)}


def test_system_renamed_a_thousand_times_keeps_its_identity(spark):
    rows = [("J", f"name{i // 2 + i % 2}", f"{i // 2:04d}") for i in range(2000)]
    out = system_identity_components(spark.createDataFrame(rows, "jurisdiction string, name string, id string")).collect()
    assert {(r.identity, r.n_ids, r.n_names) for r in out} == {("0000", 1000, 1001)} and len(out) == 2000
