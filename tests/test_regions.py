"""Components and regions of link graphs against reachability found node by node."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lexigraph.operators import graph, regions, suggestions


def reached(start, nexts):
    seen, todo = {start}, [start]
    while todo:
        for n in nexts[todo.pop()] - seen:
            seen.add(n)
            todo.append(n)
    return seen


def expected(nodes, links):
    ahead, back = {n: set() for n in nodes}, {n: set() for n in nodes}
    for a, b in links:
        if a in ahead and b in ahead:
            ahead[a].add(b)
            back[b].add(a)
    to, of = {n: reached(n, ahead) for n in nodes}, {n: reached(n, back) for n in nodes}
    component = {n: min(to[n] & of[n]) for n in nodes}
    if not nodes:
        return set()
    core = min(Counter(component.values()).items(), key=lambda x: (-x[1], x[0]))[0]
    near = reached(core, {n: ahead[n] | back[n] for n in nodes})

    def region(n):
        if component[n] == core:
            return "core"
        return "in" if core in to[n] else "out" if core in of[n] else "tendril" if n in near else "apart"

    return {(n, component[n], region(n)) for n in nodes}


def random_graph(seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(1 << 62), 40)
    return nodes, [(rng.choice(nodes), rng.choice([*nodes, 7])) for _ in range(45)]


GRAPHS = {
    "empty": ([], []),
    "no links": ([3, 1, 2], []),
    "two equal cores, a loop, repeats": ([1, 2, 3, 4, 5, 6], [(3, 4), (4, 3), (2, 5), (5, 2), (5, 2), (1, 1), (4, 2), (6, 1)]),
    "chain": (list(range(12)), [(i, i + 1) for i in range(11)]),
    "random": random_graph(1),
    "another": random_graph(4),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_regions_equal_reachability(spark, tmp_path, name):
    nodes, links = GRAPHS[name]
    verts = spark.createDataFrame([(n,) for n in nodes], "id bigint")
    ends = spark.createDataFrame(links, "src bigint, dst bigint")
    rows = regions.graph_regions(verts, ends, str(tmp_path / "run")).collect()
    assert len(rows) == len(nodes) and {tuple(r) for r in rows} == expected(nodes, links)


def test_suggestions_count_repeats_and_leave_out_known_links(spark, tmp_path):
    # 9 has no record; 1 links to 2 twice; 2 links back to 1, which is not suggested to itself.
    lines = spark.createDataFrame(list(enumerate(["1 2 2 3 9", "2 4 4 1 9", "3 4 5", "4", "5 5"])), "line_id bigint, line string")
    rows = suggestions.link_suggestions(graph.records(lines), str(tmp_path / "steps")).collect()
    assert {(r.id, r.position, r.suggested): r.score for r in rows} == pytest.approx(
        {(1, 1, 4): 0.5 * 0.5 + 0.25 * 0.5, (1, 2, 5): 0.25 * 0.5, (2, 1, 3): 0.25 * 0.25}
    )
