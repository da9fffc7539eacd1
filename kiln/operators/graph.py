"""Graph algorithms as rounds of joins and aggregations over edge tables.

Every round's state is written to the checkpoint folder (``Rounds``), so plans stay
flat and a lost executor costs one round.  Loops stop on a data-driven test; a
loop that reaches its round limit raises instead of returning partial answers.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import Rounds, scratch_path, small_broadcasts


class RoundLimitError(RuntimeError):
    """An iterative graph job did not finish within its round limit."""


def undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs ``(lo, hi)`` of different endpoints."""
    return (
        edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"))
        .distinct()
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each unordered pair as two directed rows ``(u, v)``."""
    return pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return (
        edges.select(F.col(src).alias("vertex"))
        .unionByName(edges.select(F.col(dst).alias("vertex")))
        .filter(F.col("vertex").isNotNull())
        .distinct()
    )


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Ascending distinct neighbour list and degree of every vertex, loops and repeats dropped."""
    directed = both_directions(undirected_pairs(edges, src, dst))
    lists = directed.groupBy(F.col("u").alias("vertex")).agg(F.array_sort(F.collect_list("v")).alias("neighbours"))
    return (
        vertices(edges, src, dst)
        .join(lists, "vertex", "left")
        .select(
            "vertex",
            F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours"),
        )
        .withColumn("degree", F.size("neighbours"))
    )


def edges_from_matrix(cells: DataFrame, size: DataFrame, row: str = "i", col: str = "j", value: str = "value") -> DataFrame:
    """Links ``(src, dst)`` of a matrix held as its non-zero cells.  ``size`` lists the matrix's rows
    and columns as ``vertex``; each gets a loop, so that one without links is still a vertex."""
    links = cells.filter((F.col(value) != 0) & (F.col(row) != F.col(col))).select(F.col(row).alias("src"), F.col(col).alias("dst"))
    return links.unionByName(size.select(F.col("vertex").alias("src"), F.col("vertex").alias("dst")))


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every larger end has one smaller end that has none itself."""
    ends = pairs.select(F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        pairs.select(F.col("lo").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    sums = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.filter("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 64) -> DataFrame:
    """Label each vertex with the smallest vertex of its connected component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every
    edge joins a vertex to its component's minimum; O(log n) rounds on typical
    graphs.  Raises ``RoundLimitError`` when ``max_rounds`` is reached.
    """
    rounds = Rounds(edges.sparkSession, "components")
    e = rounds.cut(undirected_pairs(edges, src, dst), "edges")
    for _ in range(max_rounds):
        if _all_stars(e):
            break
        # Large star: each vertex points its larger neighbours at its smallest neighbour.
        d = both_directions(e)
        m = d.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = d.filter(F.col("v") > F.col("u")).join(m, "u").select("m", F.col("v").alias("u")).distinct()
        # Small star: each vertex and its smaller neighbours point at the smallest of them.
        m2 = large.groupBy("u").agg(F.min("m").alias("low"))
        small = large.join(m2, "u").select("low", F.explode(F.array("u", "m")).alias("hi")).filter(F.col("low") != F.col("hi"))
        e = rounds.cut(small.select(F.col("low").alias("lo"), "hi").distinct(), "edges")
    else:
        raise RoundLimitError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy(F.col("hi").alias("vertex")).agg(F.min("lo").alias("component"))
    return vertices(edges, src, dst).join(labels, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )


def shortest_hops(edges: DataFrame, source: int, src: str = "src", dst: str = "dst", max_rounds: int = 100_000) -> DataFrame:
    """Breadth-first distances in edges from ``source`` over the undirected graph, with
    the lexicographically smallest shortest path to every vertex.

    Each level is written once, as one parent per vertex and the place of its path among the
    level's paths; that place is all the next level needs to choose its parents.  Neighbours of
    a level lie in it or beside it, so earlier levels are not read again.  Paths are put
    together at the end.  Unreachable vertices get NULL.
    """
    spark = edges.sparkSession
    rounds = Rounds(spark, "hops")
    directed = rounds.cut(both_directions(undirected_pairs(edges, src, dst)))
    verts = vertices(edges, src, dst)
    folder = scratch_path(spark, "levels")

    def write(level: DataFrame, hops: int) -> DataFrame:
        path = f"{folder}/hops={hops}"
        level.write.parquet(path)
        return spark.read.schema(level.schema).parquet(path)

    last = write(verts.filter(F.col("vertex") == source).select("vertex", F.lit(None).cast("bigint").alias("parent"), F.lit(0).cast("bigint").alias("place")), 0)
    nearby, hops = last, 0
    while not last.isEmpty():
        hops += 1
        if hops > max_rounds:
            raise RoundLimitError(f"shortest hops exceeded {max_rounds} levels")
        met = last.join(directed, last["vertex"] == directed["u"]).select(F.col("v").alias("vertex"), "place", F.col("u").alias("parent"))
        new = met.join(nearby.select("vertex"), "vertex", "left_anti").groupBy("vertex").agg(F.min(F.struct("place", "parent")).alias("best"))
        # Ids that grow with the sort order: gaps between partitions do no harm.
        placed = new.orderBy("best.place", "vertex").select("vertex", "best.parent", F.monotonically_increasing_id().alias("place"))
        before, last = last, write(placed, hops)
        nearby = before.unionByName(last)
    found = spark.read.parquet(folder).select("vertex", "parent", F.col("hops").cast("bigint").alias("hops"))
    return verts.join(_paths(found, hops, rounds), "vertex", "left").select("vertex", "hops", "path")


def _paths(tree: DataFrame, depth: int, rounds: Rounds) -> DataFrame:
    """``(vertex, hops, path)``: the way from the root to each vertex of a tree of parents.  Every
    round doubles the length of the pieces, so there are as many as ``depth`` has binary digits."""
    pieces = tree.select("vertex", "hops", F.col("parent").alias("up"), F.array("vertex").alias("path"))
    for _ in range(max(depth - 1, 0).bit_length()):
        above = pieces.select(F.col("vertex").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        joined = pieces.join(above, "up", "left")
        pieces = rounds.cut(
            joined.select("vertex", "hops", F.col("_up").alias("up"), F.concat(F.coalesce("_path", F.array().cast("array<bigint>")), "path").alias("path")), "paths"
        )
    return pieces.select("vertex", "hops", "path")


def _cycle_vertices(parent: DataFrame, n_vertices: int) -> DataFrame:
    """Vertices lying on a cycle of the parent graph (each vertex has at most one
    parent), found by pointer jumping: after 2^k >= n steps every walk that does not
    end at a root sits on a cycle."""
    spark = parent.sparkSession
    rounds = Rounds(spark, "parent-jumps")
    jump = parent.select("vertex", F.col("parent").alias("anc")).filter(F.col("anc").isNotNull())
    jump = rounds.cut(jump)
    steps = 1
    # Walks that reach a root drop out; when none is left, there is no cycle.
    while steps < n_vertices + 1 and not jump.isEmpty():
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.anc") == F.col("b.vertex")).select(
            F.col("a.vertex").alias("vertex"), F.col("b.anc").alias("anc")
        )
        jump = rounds.cut(nxt, "jump")
        steps *= 2
    return jump.select(F.col("anc").alias("vertex")).distinct()


def _reachable(start: DataFrame, directed: DataFrame, rounds: Rounds) -> DataFrame:
    """All vertices reachable from ``start`` (column ``vertex``) along ``src -> dst``."""
    seen = rounds.cut(start.select("vertex").distinct())
    frontier = seen
    while not frontier.isEmpty():
        nxt = frontier.join(directed, frontier["vertex"] == directed["src"]).select(F.col("dst").alias("vertex")).distinct()
        nxt = nxt.join(seen, "vertex", "left_anti")
        frontier = rounds.cut(nxt, "frontier")
        seen = rounds.cut(seen.unionByName(frontier), "seen")
    return seen


def _latest(log: list[DataFrame]) -> DataFrame:
    """Least distance of each vertex, and its parent then, from tables of changes."""
    every = reduce(DataFrame.unionByName, log)
    return every.groupBy("vertex").agg(F.min(F.struct("dist", "parent")).alias("b")).select("vertex", "b.dist", "b.parent")


def _relax(live: DataFrame, state: DataFrame, changed: DataFrame, n: int, rounds: Rounds, tables: int = 8):
    """Relax edges until no distance changes or a negative cycle shows.

    Only vertices whose distance changed pass it on, and only they are written; ``tables`` such
    tables are merged into one.  Returns the state, the vertices that still change, and vertices
    on or behind a negative cycle (None if all distances have settled).
    """
    log, r = [state], 0
    may_cycle = not live.filter("w < 0").isEmpty()
    while not changed.isEmpty():
        r += 1
        step = changed.join(live, changed["vertex"] == live["src"]).select(
            F.col("dst").alias("vertex"), (F.col("dist") + F.col("w")).alias("dist"), F.col("src").alias("parent")
        )
        best = step.groupBy("vertex").agg(F.min(F.struct("dist", "parent")).alias("b")).select("vertex", "b.dist", "b.parent")
        known = reduce(DataFrame.unionByName, log).select("vertex", F.col("dist").alias("known"))
        no_better = best.join(known, "vertex").filter("known <= dist").select("vertex")
        changed = rounds.cut(best.join(no_better, "vertex", "left_anti"))
        log.append(changed)
        if len(log) > tables:
            log = [rounds.cut(_latest(log), "state")]
        if may_cycle and r & (r - 1) == 0 and r >= 4 and not changed.isEmpty():
            cycle = _cycle_vertices(_latest(log), n)
            if not cycle.isEmpty():
                return _latest(log), changed, cycle
        if may_cycle and r >= n and not changed.isEmpty():
            return _latest(log), changed, changed.select("vertex")
    return _latest(log), changed, None


def _weighted(edges: DataFrame, source: int, src: str, dst: str, weight: str, rounds: Rounds):
    """Lightest edge of every ordered pair, the start of a search from ``source``, and all vertices."""
    directed = rounds.cut(
        edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & F.col(weight).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.min(F.col(weight).cast("bigint")).alias("w"))
    )
    verts = vertices(edges, src, dst)
    start = verts.filter(F.col("vertex") == source).select("vertex", F.lit(0).cast("bigint").alias("dist"), F.lit(None).cast("bigint").alias("parent"))
    return directed, rounds.cut(start), verts


def has_negative_cycle(edges: DataFrame, source: int, src: str = "src", dst: str = "dst", weight: str = "weight") -> bool:
    """Whether a directed cycle of negative total weight can be reached from ``source``.  Stops at
    the first one found."""
    rounds = Rounds(edges.sparkSession, "cycle")
    directed, start, verts = _weighted(edges, source, src, dst, weight, rounds)
    if not directed.filter("w < 0").isEmpty():
        return _relax(directed, start, start, verts.count(), rounds)[2] is not None
    return False


def shortest_distances(
    edges: DataFrame, source: int, src: str = "src", dst: str = "dst", weight: str = "weight"
) -> DataFrame:
    """Least total weight of a directed walk from ``source`` to every vertex, with
    vertices behind a reachable negative cycle marked ``unbounded``.

    Relaxation rounds only expand vertices whose distance changed (Bellman-Ford with
    a changed-vertex frontier).  A distance improves only through a strictly better
    parent, so a cycle in the parent pointers is a negative cycle; the parent graph
    is checked when the round number reaches a power of two.  Vertices reachable
    from a found cycle are unbounded and leave the relaxation; the rest converge to
    exact distances.  After as many rounds as vertices, any vertex still improving
    is itself behind a negative cycle.
    """
    spark = edges.sparkSession
    rounds = Rounds(spark, "distances")
    live, state, verts = _weighted(edges, source, src, dst, weight, rounds)
    n = verts.count()
    unbounded = spark.createDataFrame([], "vertex bigint")
    with small_broadcasts(spark):
        state, changed, cycle = _relax(live, state, state, n, rounds)
        while cycle is not None:
            lost = _reachable(cycle, live, Rounds(spark, "unbounded"))
            unbounded = rounds.cut(unbounded.unionByName(lost).distinct())
            live = rounds.cut(
                live.join(unbounded.withColumnRenamed("vertex", "src"), "src", "left_anti").join(
                    unbounded.withColumnRenamed("vertex", "dst"), "dst", "left_anti"
                )
            )
            kept = rounds.cut(state.join(unbounded, "vertex", "left_anti"))
            state, changed, cycle = _relax(live, kept, changed.join(unbounded, "vertex", "left_anti"), n, rounds)
    marked = unbounded.withColumn("unbounded", F.lit(True))
    return (
        verts.join(state, "vertex", "left")
        .join(marked, "vertex", "left")
        .select(
            "vertex",
            F.when(F.col("unbounded").isNull(), F.col("dist")).alias("distance"),
            F.coalesce("unbounded", F.lit(False)).alias("unbounded"),
        )
    )


def _tile_distances(cells: pd.DataFrame) -> pd.DataFrame:
    """Steps between the places of interest of one tile on ways that stay inside it.  All places
    are flooded together, one step at a time."""
    r0, c0 = cells["r"].min(), cells["c"].min()
    r, c = (cells["r"] - r0).to_numpy(), (cells["c"] - c0).to_numpy()
    free = np.zeros((r.max() + 3, c.max() + 3), dtype=bool)
    free[r + 1, c + 1] = True
    marked = cells["marked"].to_numpy()
    pr, pc = r[marked] + 1, c[marked] + 1
    edge = np.zeros((len(pr), *free.shape), dtype=bool)
    edge[np.arange(len(pr)), pr, pc] = True
    seen, steps, found = edge.copy(), 0, []
    while edge.any():
        source, target = np.nonzero(edge[:, pr, pc])
        found.append((source, target, np.full(len(source), steps)))
        near = np.zeros_like(edge)
        near[:, 1:] |= edge[:, :-1]
        near[:, :-1] |= edge[:, 1:]
        near[:, :, 1:] |= edge[:, :, :-1]
        near[:, :, :-1] |= edge[:, :, 1:]
        edge = near & free & ~seen
        seen |= edge
        steps += 1
    source, target, d = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, dtype=np.int64)] * 3
    at = lambda places, start, which: (places[which] - 1 + start).astype("int32")
    return pd.DataFrame({
        "grid": cells["grid"].iloc[0], "r": at(pr, r0, source), "c": at(pc, c0, source),
        "r2": at(pr, r0, target), "c2": at(pc, c0, target), "d": d,
    })


def grid_paths(cells: DataFrame, requests: DataFrame, tile: int = 32) -> DataFrame:
    """Shortest 4-neighbour path length, in cells, for every start/goal request.

    ``cells``: ``grid, r, c, blocked``; ``requests``: ``request_id, grid, sr, sc, gr, gc``.
    ``length`` is the number of cells on the path, both ends included, and 0 when there is no
    path or an end is blocked or off the grid; ``mean_length`` averages over all requests.

    A grid is cut into square tiles.  Within each, one task finds the steps between its starts,
    its goals and the cells where a way may leave it.  The search then goes from tile to tile,
    so it takes as many rounds as a path crosses tiles, and grids of one tile take none.
    """
    spark = cells.sparkSession
    rounds = Rounds(spark, "grid-paths")
    whole = lambda name: F.col(name).cast("int").alias(name)
    free = cells.filter(~F.col("blocked")).select("grid", whole("r"), whole("c")).distinct()
    asked = requests.select("request_id", "grid", whole("sr"), whole("sc"), whole("gr"), whole("gc"))

    # Moves from a tile's rim to the next tile.
    sides = F.filter(
        F.array(*[
            F.when(F.pmod(F.col(axis), F.lit(tile)) == rim, F.struct((F.col("r") + dr).alias("nr"), (F.col("c") + dc).alias("nc")))
            for axis, rim, dr, dc in (("r", 0, -1, 0), ("r", tile - 1, 1, 0), ("c", 0, 0, -1), ("c", tile - 1, 0, 1))
        ]),
        lambda move: move.isNotNull(),
    )
    beyond = free.select("grid", F.col("r").alias("nr"), F.col("c").alias("nc"))
    exits = rounds.cut(free.select("grid", "r", "c", F.explode(sides).alias("to")).select("grid", "r", "c", "to.*").join(beyond, ["grid", "nr", "nc"]))

    ends = asked.select("grid", F.col("sr").alias("r"), F.col("sc").alias("c")).union(asked.select("grid", "gr", "gc"))
    places = ends.union(exits.select("grid", "r", "c")).distinct().withColumn("marked", F.lit(True))
    tiles = free.join(places, ["grid", "r", "c"], "left").fillna(False, ["marked"])
    kind = cells.schema["grid"].dataType.simpleString()
    inside = rounds.cut(
        tiles.groupBy("grid", F.floor(F.col("r") / tile).alias("tr"), F.floor(F.col("c") / tile).alias("tc")).applyInPandas(
            lambda one: _tile_distances(one), f"grid {kind}, r int, c int, r2 int, c2 int, d bigint"
        )
    )
    out_of = exits.select("grid", F.col("r").alias("r2"), F.col("c").alias("c2"), "nr", "nc")
    hops = rounds.cut(inside.join(out_of, ["grid", "r2", "c2"]).select("grid", "r", "c", "nr", "nc", (F.col("d") + 1).alias("step")))

    goals = asked.select("request_id", F.col("gr").alias("r2"), F.col("gc").alias("c2"))
    reached = asked.select("request_id", "grid", F.col("sr").alias("r"), F.col("sc").alias("c"), F.lit(0).cast("bigint").alias("far"))
    best, new = reached, reached
    found = asked.select("request_id", F.lit(None).cast("bigint").alias("steps")).limit(0)
    while True:
        # Ways that end in the tile just reached, then one tile further where that is shorter than any way so far.
        ended = new.join(inside, ["grid", "r", "c"]).join(goals, ["request_id", "r2", "c2"]).select("request_id", (F.col("far") + F.col("d")).alias("steps"))
        found = rounds.cut(found.unionByName(ended).groupBy("request_id").agg(F.min("steps").alias("steps")), "found")
        onward = (
            new.join(hops, ["grid", "r", "c"])
            .groupBy("request_id", "grid", F.col("nr").alias("r"), F.col("nc").alias("c"))
            .agg(F.min(F.col("far") + F.col("step")).alias("far"))
        )
        known = best.withColumnRenamed("far", "before").drop("grid")
        new = rounds.cut(
            onward.join(known, ["request_id", "r", "c"], "left").join(found, "request_id", "left")
            .filter((F.col("before").isNull() | (F.col("far") < F.col("before"))) & (F.col("steps").isNull() | (F.col("far") < F.col("steps"))))
            .select(*reached.columns),
            "new",
        )
        if new.isEmpty():
            break
        best = rounds.cut(best.unionByName(new).groupBy("request_id", "grid", "r", "c").agg(F.min("far").alias("far")), "best")
    out = asked.join(found, "request_id", "left").select(
        "request_id", "grid", "sr", "sc", "gr", "gc", F.coalesce(F.col("steps") + 1, F.lit(0)).cast("bigint").alias("length")
    )
    mean = out.agg(F.avg("length").alias("mean_length"))
    return out.crossJoin(F.broadcast(mean))
