"""Whole jobs against plain serial computations of the same figures."""

import json
import random
import re
from collections import defaultdict, deque
from kiln.plans import graphs


def read_reply(text, style):
    """The answer in a reply, or None if it holds no valid one of its style."""
    text = re.sub(r"(?s)<think>.*?</think>", "", text or "")
    if fence := re.search(r"(?s)```(?:json)?(.*?)```", text):
        text = fence[1]
    try:
        found = json.loads(text[text.index("{") : text.rindex("}") + 1])
        whole = {
            "plain": lambda: True,
            "few_shot": lambda: type(found["confidence"]) in (int, float) and 0 <= found["confidence"] <= 1,
            "step_by_step": lambda: isinstance(found["reasoning"], str),
            "role": lambda: isinstance(found["evidence"], str),
        }
        return found["answer"] if isinstance(found["answer"], bool) and whole[style]() else None
    except (ValueError, KeyError, TypeError):
        return None


def test_graph_read_from_its_matrix(spark, tmp_path):
    draw = random.Random(3)
    edges = [(i, draw.randint(1, 30), draw.randint(1, 30), draw.choice([1, 2, 0, None])) for i in range(32)]
    # Weights that cancel make no link, yet both ends are vertices.
    edges += [(90, 50, 51, 3), (91, 50, 51, -3), (92, 1, 2, 1), (93, 60, 60, 5)]
    spark.createDataFrame(edges, "edge_id long, src long, dst long, weight int").write.parquet(str(tmp_path / "graph_edges.parquet"))
    sums, near = defaultdict(int), defaultdict(set)
    for _, a, b, w in edges:
        sums[a, b] += w or 0
    for (a, b), w in sums.items():
        near[a], near[b] = near[a] | ({b} if w and a != b else set()), near[b]
        near[b] |= {a} if w and a != b else set()

    def steps(start):
        found, queue = {start: 0}, deque([start])
        while queue:
            for v in near[at := queue.popleft()]:
                if v not in found:
                    found[v] = found[at] + 1
                    queue.append(v)
        return found

    want = {(v, tuple(sorted(n)), len(n), min(steps(v)), steps(1).get(v)) for v, n in near.items()}
    got = graphs.graph_analysis(spark, str(tmp_path)).collect()
    assert {(r.vertex, tuple(r.neighbours), r.degree, r.component, r.hops) for r in got} == want and len(got) == len(want)
