"""Operator behaviour on small tables built here, against hand-worked or brute-force answers."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import clean, graph, joins, ml, ranking, requests, selection, text
from kiln.plans import crashes
from kiln.plans import ml as ml_plans
from kiln.sources import topic
from tests.conftest import sf


def raw_rows(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, topic.RAW_TOPIC_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1735689600) + F.col("offset")))


def test_decode_message_shapes(spark):
    payloads = [
        '{"event_id": "a", "timestamp": 1735689600.5, "event_type": "click", "user_id": "user_7", "value": 1.25, "metadata": {"k": 1}}',
        '{"event_id": "b", "timestamp": 1735689600500, "event_type": " View", "user_id": 12, "value": 3, "metadata": "x"}',
        '{"event_id": "c", "timestamp": "2025-01-01T00:00:01", "event_type": "login"}',
        '{"event_id": "", "timestamp": 1, "event_type": "x"}',
        '{"event_id": "d", "timestamp": true, "event_type": "x"}',
        '{"event_id": "e", "timestamp": 1}',
        "[1, 2]",
        "not json",
        None,
    ]
    out = {r.offset: r for r in topic.decode_messages(raw_rows(spark, payloads)).collect()}
    assert out[0].reason is None and out[0].user_id == 7 and out[0].value == 1.25
    assert out[0].event_time.isoformat().startswith("2025-01-01T00:00:00.5")
    assert json.loads(out[0].metadata) == {"k": 1}
    assert out[1].reason is None and out[1].event_type == " View" and out[1].user_id == 12
    assert out[1].event_time == out[0].event_time
    assert out[2].reason is None and out[2].user_id is None and out[2].metadata is None
    assert [out[i].reason for i in range(3, 9)] == [
        "missing_event_id",
        "bad_timestamp",
        "missing_event_type",
        "not_json_object",
        "not_json_object",
        "null_payload",
    ]


def test_ceil_div_exact(spark):
    df = spark.createDataFrame([(7, 2), (-1, 3), (5, 2), (4, 2), (3, 0), (7, -2), (-7, -2)], "a bigint, b bigint")
    got = [r[0] for r in df.select(clean.ceil_div(F.col("a"), F.col("b"))).collect()]
    assert got == [4, 0, 3, 2, -1, -3, 4]


def test_duel_outcomes(spark):
    df = spark.createDataFrame([(4, 2, 4, 2), (2, 1, 3, 2), (5, 0, 5, 0), (0, 3, 5, 1)], "lh long, la long, rh long, ra long")
    got = [r[0] for r in df.select(joins.duel_outcome(F.col("lh"), F.col("la"), F.col("rh"), F.col("ra"))).collect()]
    assert got == ["win", "loss", "undecided", "loss"]


def test_duel_counts_match_all_pairs(spark):
    cards = [(i, "A" if i % 3 else "B", h, a) for i, (h, a) in enumerate([(4, 2), (4, 2), (3, 1), (5, 0), (2, 3), (0, 1), (6, 2), (1, 1)])]
    df = spark.createDataFrame(cards, "card_id long, cls string, health long, attack long")
    got = {r.card_id: (r.wins, r.losses, r.undecided) for r in joins.duel_counts(df, "card_id", "cls", "health", "attack").collect()}
    pairs = df.alias("l").join(df.alias("r"), (F.col("l.cls") == F.col("r.cls")) & (F.col("l.card_id") != F.col("r.card_id")))
    o = pairs.select(
        F.col("l.card_id").alias("id"),
        joins.duel_outcome(F.col("l.health"), F.col("l.attack"), F.col("r.health"), F.col("r.attack")).alias("o"),
    )
    want = {i: [0, 0, 0] for i, *_ in cards}
    for r in o.collect():
        want[r.id][["win", "loss", "undecided"].index(r.o)] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_knapsack_examples(spark):
    items = spark.createDataFrame(
        [(1, 1, 10, 60), (1, 2, 20, 100), (1, 3, 30, 120), (2, 4, 6, 60), (2, 5, 5, 40), (2, 6, 4, 20), (2, 7, 5, 0)],
        "basket long, item long, weight int, value int",
    )
    greedy = {r.basket: r for r in selection.greedy_fill(items, "basket", "item", "weight", "value").collect()}
    exact = {r.basket: r.best_value for r in selection.exact_fill(items, "basket", "weight", "value").collect()}
    assert greedy[1].capacity == 30 and exact[1] == 160
    assert greedy[2].capacity == 10 and greedy[2].greedy_value == 80 and exact[2] == 80


def test_greedy_never_beats_exact(spark):
    import random

    rng = random.Random(5)
    rows = [(b, b * 100 + i, rng.randint(1, 20), rng.randint(1, 50)) for b in range(12) for i in range(rng.randint(3, 12))]
    items = spark.createDataFrame(rows, "basket long, item long, weight int, value int")
    greedy = {r.basket: r.greedy_value for r in selection.greedy_fill(items, "basket", "item", "weight", "value").collect()}
    exact = {r.basket: r.best_value for r in selection.exact_fill(items, "basket", "weight", "value").collect()}
    for b in greedy:
        ws = [(w, v) for bb, _, w, v in rows if bb == b]
        cap = sum(w for w, _ in ws) // 2
        brute = max(sum(v for _, v in c) for k in range(len(ws) + 1) for c in itertools.combinations(ws, k) if sum(w for w, _ in c) <= cap)
        assert exact[b] == brute
        assert greedy[b] <= exact[b]


def test_pareto_front_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [(i, "m" + str(i % 2), rng.randint(1, 6), rng.randint(1, 6), rng.randint(1, 6)) for i in range(120)]
    rows.append((500, "m0", 6, 1, 1))
    rows.append((501, "m0", 6, 1, 1))
    df = spark.createDataFrame(rows, "id long, market string, a int, b int, c int")
    dirs = {"a": "max", "b": "min", "c": "min"}
    got = {r.id for r in ranking.pareto_front(df, dirs, ["market"], "id").collect()}

    def better(p, q):
        pv, qv = (p[2], -p[3], -p[4]), (q[2], -q[3], -q[4])
        return all(x >= y for x, y in zip(qv, pv)) and any(x > y for x, y in zip(qv, pv))

    want = {p[0] for p in rows if not any(q[1] == p[1] and better(p, q) for q in rows)}
    assert got == want
    assert {500, 501} <= got


def test_huffman_and_lzw_examples():
    assert text.huffman_total_bits([4, 2, 1]) == 10
    assert text.huffman_total_bits([9]) == 9
    assert text.lzw_code_count(b"ABABABA") == 4
    assert text.lzw_code_count(b"") == 0


def test_huffman_total_is_tree_independent():
    import random

    rng = random.Random(1)
    counts = [rng.randint(1, 100) for _ in range(40)]
    heap = [(c, i, 0) for i, c in enumerate(counts)]
    depth = {}
    # Explicit tree: depths of leaves, then total = sum(count * depth).
    nodes = {i: [i] for i in range(len(counts))}
    heapq.heapify(heap)
    nid = len(counts)
    while len(heap) > 1:
        c1, a, _ = heapq.heappop(heap)
        c2, b, _ = heapq.heappop(heap)
        for leaf in nodes[a] + nodes[b]:
            depth[leaf] = depth.get(leaf, 0) + 1
        nodes[nid] = nodes.pop(a) + nodes.pop(b)
        heapq.heappush(heap, (c1 + c2, nid, 0))
        nid += 1
    assert text.huffman_total_bits(counts) == sum(counts[i] * depth[i] for i in range(len(counts)))


def test_ttl_acceptance_does_not_extend(spark):
    df = spark.createDataFrame([("k", 0.0, "a"), ("k", 3000.0, "b"), ("k", 3600.0, "c"), ("k", 7000.0, "d")], "key string, t double, rid string")
    out = requests.accept_within_ttl(df, "key", F.col("t"), [F.col("rid")], 3600)
    assert {r.rid: r.accepted for r in out.collect()} == {"a": True, "b": False, "c": True, "d": False}


def test_ttl_acceptance_of_a_busy_key_matches_a_serial_search(spark):
    df = spark.range(60_000).selectExpr("if(id % 5 = 0, null, id % 2) AS key", "id AS rid", "cast(xxhash64(id) % 400000 AS double) AS t")
    got = requests.accept_within_ttl(df, "key", F.col("t"), [F.col("rid")], 3600).toPandas()
    assert len(got) == 60_000
    for _, rows in got.groupby("key", dropna=False):
        last, want = -math.inf, []
        rows = rows.sort_values(["t", "rid"])
        for t in rows["t"]:
            want.append(t - last >= 3600)
            last = t if want[-1] else last
        assert want == rows["accepted"].tolist()


def test_fingerprint_ignores_argument_order():
    assert requests.fingerprint_text("op", {"b": "2", "a": "1"}) == requests.fingerprint_text("op", {"a": "1", "b": "2"})
    assert len(requests.fingerprint_text("op", {})) == 16


def test_exact_quantile_nearest_rank(spark):
    vals = [float(v) for v in range(1, 101)] + [0.0, -1.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, d double")
    got = requests.exact_quantile(df, "g", "d", 0.99).collect()[0].quantile
    s = sorted(vals)
    want = s[math.ceil(0.99 * len(s)) - 1]
    assert got == want


def test_dense_position_is_gap_free(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("k"), F.col("id").alias("id")).repartition(7)
    out = clean.dense_position(df, [F.col("k"), F.col("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 1001))
    assert [(r.k, r.id) for r in out] == sorted((r.k, r.id) for r in out)


def _graph(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long, weight int")


def test_components_match_union_find(spark):
    edges = [(1, 2, 1), (2, 3, 1), (4, 5, 1), (6, 6, 1), (7, 8, 1), (8, 9, 1), (9, 7, 1), (10, 3, 1)]
    got = {r.vertex: r.component for r in graph.connected_components(_graph(spark, edges)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 7}


def test_hops_pick_smallest_path(spark):
    edges = [(1, 3, 1), (1, 2, 1), (3, 4, 1), (2, 4, 1), (4, 5, 1), (6, 7, 1)]
    got = {r.vertex: (r.hops, r.path) for r in graph.shortest_hops(_graph(spark, edges), 1).collect()}
    assert got[4] == (2, [1, 2, 4])
    assert got[5] == (3, [1, 2, 4, 5])
    assert got[6] == (None, None)


def _bellman_ford(edges, source):
    verts = {v for e in edges for v in e[:2]}
    dist = {v: math.inf for v in verts}
    dist[source] = 0
    es = [e for e in edges if e[2] is not None]
    for _ in range(len(verts) - 1):
        for u, v, w in es:
            if dist[u] + w < dist[v]:
                dist[v] = dist[u] + w
    bad = {v for u, v, w in es if dist[u] + w < dist[v]}
    changed = True
    while changed:
        changed = False
        for u, v, _ in es:
            if u in bad and v not in bad:
                bad.add(v)
                changed = True
    return {v: (None if (v in bad or dist[v] == math.inf) else dist[v], v in bad) for v in verts}


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 4), (1, 3, 1), (3, 2, 1), (2, 4, 1), (4, 5, 2), (6, 5, 1)],
        [(1, 2, 1), (2, 3, -2), (3, 2, 1), (3, 4, 1), (5, 6, -1), (6, 5, -1), (1, 7, None)],
        [(1, 1, -1), (1, 2, 3), (3, 4, 1)],
        [(1, 2, 0), (2, 3, 0), (3, 1, 0), (3, 4, -5)],
    ],
)
def test_distances_match_bellman_ford(spark, edges):
    got = {r.vertex: (r.distance, r.unbounded) for r in graph.shortest_distances(_graph(spark, edges), 1).collect()}
    want = _bellman_ford(edges, 1)
    assert got == want
    assert graph.has_negative_cycle(_graph(spark, edges), 1) == any(unbounded for _, unbounded in want.values())


def test_geodesic_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 10.0, 10.0, 10.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(joins.geodesic_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 111.319) < 0.05
    assert got[1] == 0.0


def test_concessions_and_floors(spark):
    rows = [(r, j, f) for r in range(3, 21) for j in range(2, 21) for f in range(4, 21) if r + j + f <= 20 and r >= j and f <= 2 * j]
    df = spark.createDataFrame(rows, "r int, j int, f int").select(
        "r", "j", "f",
        (8 * F.sqrt(F.col("r").cast("double"))).alias("academic"),
        (6 * F.col("j")).cast("double").alias("financial"),
        (5 * F.sqrt(F.col("f").cast("double"))).alias("health"),
    )
    assert df.count() == 127
    pick = ranking.select_with_concessions(df, ["academic", "financial", "health"], 0.1, ["r", "j", "f"]).collect()[0]
    assert (pick.r, pick.j, pick.f) == (12, 4, 4)


def _trained_serially(rows, optimizer, lr, epochs, share, seed=42):
    """Loss per epoch of one logistic model, rows held in one matrix."""
    ids, x, y = (np.array(column, dtype=float) for column in zip(*rows))
    w, m, v, losses = np.zeros(x.shape[1] + 1), 0.0, 0.0, []
    x = np.hstack([x, np.ones((len(x), 1))])
    for t in range(1, epochs + 1):
        seen = np.ones(len(x), dtype=bool)
        if optimizer == "sgd":
            digests = [hashlib.md5(f"{seed}:{int(i)}:{t}".encode()).hexdigest() for i in ids]
            seen = np.array([int(d[:8], 16) < int(share * 2**32) for d in digests])
        p = 1 / (1 + np.exp(-(x[seen] @ w)))
        losses.append(-np.mean(y[seen] * np.log(p) + (1 - y[seen]) * np.log(1 - p)))
        g = (p - y[seen]) @ x[seen] / seen.sum()
        if optimizer == "adam":
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
            g = (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w = w - lr * g
    return losses


def test_logistic_training_equals_a_serial_run(spark):
    rng = np.random.default_rng(2)
    rows = [(i, x.tolist(), float(x[0] + 0.5 * x[1] > 0)) for i, x in enumerate(rng.standard_normal((403, 4)))]
    df = spark.createDataFrame(rows, "id long, x array<double>, y double").repartition(5)
    configs = [("gd", 0.5), ("adam", 0.05), ("sgd", 0.5)]
    found = ml.train_logistic(df, "x", "y", 4, configs, epochs=15, batch_share=0.2, key="id")
    for optimizer, lr in configs:
        losses = [r["loss"] for r in found if r["optimizer"] == optimizer]
        assert losses == pytest.approx(_trained_serially(rows, optimizer, lr, 15, 0.2), rel=1e-9)


def test_dashboard_holds_every_chart_figure(spark, data_dir):
    folder = sf(data_dir, "sf0.001")
    got = {(r.chart, r.label, r.measure): r.value for r in crashes.crash_dashboard(spark, folder).collect()}
    for r in crashes.crashes_by_weekday(spark, folder).collect():
        assert (got["weekday", str(r.crash_day_of_week), "crashes"], got["weekday", str(r.crash_day_of_week), "share"]) == (r.crashes, r.share)
    for r in crashes.injury_box_by_speed(spark, folder).collect():
        at = str(r.posted_speed_limit)
        assert [got["injuries_by_speed", at, m] for m in ("q1", "median", "q3", "outliers")] == [r.q1, r.median, r.q3, r.outliers]


def test_model_evaluation_figures_agree(spark, data_dir):
    rows = ml_plans.model_evaluation(spark, sf(data_dir, "sf0.01")).collect()
    for model in ("tree", "forest"):
        own = [r for r in rows if r.model == model]
        single = {r.metric: r.value for r in own if r.label is None}
        assert set(single) == {"accuracy", "macro_precision", "macro_recall", "macro_f1"} and all(0 <= v <= 1 for v in single.values())
        recall = {(r.label, r["at"]): r.value for r in own if r.metric == "recall"}
        for r in own:
            if r.metric == "threshold" and r.value is not None:
                assert recall[r.label, r.value] > 0.95
                assert all(v <= 0.95 for (label, at), v in recall.items() if label == r.label and at > r.value)
