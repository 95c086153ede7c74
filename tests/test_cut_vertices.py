from __future__ import annotations

import random

from flightnet.operators.cut_vertices import cut_vertices


def pieces(vertices: set, edges: list[tuple]) -> list[set]:
    near: dict = {v: set() for v in vertices}
    for u, v in edges:
        if u in near and v in near:
            near[u].add(v)
            near[v].add(u)
    found, left = [], set(vertices)
    while left:
        part, ahead = set(), [left.pop()]
        while ahead:
            part.add(v := ahead.pop())
            ahead += near[v] - part
        left -= part
        found.append(part)
    return found


def removed_in_turn(edges: list[tuple]) -> dict:
    out = {}
    for whole in pieces({v for e in edges for v in e}, edges):
        own = [e for e in edges if e[0] in whole]
        for v in whole:
            rest = pieces(whole - {v}, own)
            if len(rest) > 1:
                out[v] = (len(rest), len(whole) - 1 - max(map(len, rest)))
    return out


def found(spark, edges: list[tuple]) -> dict:
    rows = cut_vertices(spark.createDataFrame(edges, "u string, v string").repartition(4)).collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.n_pieces, r.n_cut_off) for r in rows}


def test_equals_removing_each_vertex_in_turn(spark):
    rng = random.Random(4)
    edges = []
    for part in range(40):
        n = rng.randint(2, 40)
        # Sparse parts have many cut vertices, dense ones few; loops and repeats are ignored.
        edges += [(f"{part}-{rng.randrange(n)}", f"{part}-{rng.randrange(n)}") for _ in range(int(n * rng.choice([0.7, 1.1, 1.5])))]
    assert found(spark, edges + edges[:10]) == removed_in_turn(edges)


def test_long_chain_with_a_hub_and_a_ring(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(1000)]
    star = [("c0500", f"s{i}") for i in range(50)]
    ring = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)] + [("r0", "c0000")]
    result = found(spark, chain + star + ring)
    assert result["c0500"] == (52, 50 + 500)
    assert result["c0001"] == (2, 10)
    assert result["r0"] == (2, 8) and not any(f"r{i}" in result for i in range(1, 9))
    assert len(result) == 1000 + 1 and "c1000" not in result


def test_graphs_without_cut_vertices(spark):
    assert found(spark, [("a", "b"), ("b", "a"), ("c", "c")]) == {}
    assert cut_vertices(spark.createDataFrame([], "u string, v string")).collect() == []
