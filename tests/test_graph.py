"""Graph loops on paths longer than any fixed number of rounds would follow."""

from __future__ import annotations

from crawlscope.operators import graph


def test_components_of_a_long_path_and_a_loop(spark):
    edges = [(f"n{i:03}", f"n{i + 1:03}") for i in range(150)] + [("x", "y"), ("z", "z")]
    got = {r.node: (r.component, r.size) for r in graph.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {**{f"n{i:03}": ("n000", 151) for i in range(151)}, "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}
