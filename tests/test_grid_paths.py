"""Shortest ways on obstacle grids against a serial search."""

import random
from collections import deque

import pytest

from kiln import session
from kiln.operators import graph


def serial(free, start, goal):
    if start not in free or goal not in free:
        return 0
    steps, queue = {start: 1}, deque([start])
    while queue:
        r, c = at = queue.popleft()
        for near in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
            if near in free and near not in steps:
                steps[near] = steps[at] + 1
                queue.append(near)
    return steps.get(goal, 0)


@pytest.mark.parametrize("tile", [4, 32])
def test_equals_a_serial_search(spark, tile):
    session.prepare(spark)
    draw = random.Random(tile)
    cells = [(g, r, c, draw.random() < 0.3) for g in (1, 2) for r in range(11) for c in range(14)]
    # A serpentine: its way crosses the same tiles again and again.
    cells += [(3, r, c, r % 2 == 1 and c != (0 if r % 4 == 1 else 13)) for r in range(11) for c in range(14)]
    asked = [(i, draw.choice((1, 2, 3)), draw.randrange(11), draw.randrange(14), draw.randrange(12), draw.randrange(15)) for i in range(40)]
    asked += [(40, 3, 0, 0, 10, 13), (41, 3, 0, 0, 0, 0), (42, 9, 0, 0, 1, 1)]
    got = graph.grid_paths(
        spark.createDataFrame(cells, "grid long, r int, c int, blocked boolean"),
        spark.createDataFrame(asked, "request_id long, grid long, sr int, sc int, gr int, gc int"), tile,
    ).collect()
    want = {i: serial({(r, c) for grid, r, c, blocked in cells if grid == g and not blocked}, (sr, sc), (gr, gc)) for i, g, sr, sc, gr, gc in asked}
    assert {r.request_id: r.length for r in got} == want and len(got) == len(want)
    assert {round(r.mean_length, 9) for r in got} == {round(sum(want.values()) / len(want), 9)}
