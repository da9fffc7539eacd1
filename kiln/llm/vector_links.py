"""Near-duplicate vectors through a neighbour graph refined by NN-descent.

Each vector starts with the neighbours it meets in buckets of random hyperplanes, in as many
tables as a link needs to be found almost surely.  Rounds then compare the neighbours of a
vector with each other (Dong, Charikar and Li, 2011) until one joins no further groups.  A
list may be full of links and still lack some.  So every comparison also tells which of its
vectors links join, however many there are, and links are counted among all members of each
connected group.  An audit compares some vectors with all others, more of them in
larger tables; more hyperplanes and rounds follow while too many have links across groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.blocks import facing_blocks
from kiln.llm.near_dedup import smallest_reachable
from kiln.operators.graph import connected_components
from kiln.session import cut_lineage, spread

#: Vectors in a bucket, on average, and the most that are compared with each other at once.
BUCKET, BLOCK = 256, 1024
#: Chance that a pair of vectors just near enough to link shares no bucket.
LOST = 1e-4


class RecallError(RuntimeError):
    """The audit still finds missing links after the last round."""


def _unit(raw) -> np.ndarray:
    """Rows of unit length, in double precision."""
    rows = np.frombuffer(b"".join(raw), dtype="<f8").reshape(len(raw), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, raw)`` of the vectors that can link: no null or non-finite part, not all zero."""

    def run(batches):
        for batch in batches:
            rows = [np.array([np.nan if x is None else x for x in v], dtype="<f8") for v in batch["vector"]]
            # Scaled by the largest part, so that huge and tiny vectors keep a finite length.
            with np.errstate(all="ignore"):
                batch["raw"] = [(v / np.abs(v).max()).tobytes() if len(v) and np.isfinite(v).all() and v.any() else None for v in rows]
            yield batch.loc[batch["raw"].notna(), ["id", "raw"]]

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter("id is not null and vector is not null")
    return spread(rows).mapInPandas(run, f"id {kind}, raw binary")


def _grouped(members: DataFrame, *keys: str) -> DataFrame:
    """Members of each group, large groups dealt at random over blocks of up to about ``BLOCK``."""
    sizes = members.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [members[k].eqNullSafe(sizes[f"_{k}"]) for k in keys]
    block = F.pmod(F.xxhash64("id", *keys), "blocks").alias("block")
    return members.join(sizes, same).select(*keys, block, "id", "raw").groupBy(*keys, "block").agg(
        F.collect_list(F.struct("id", "raw")).alias("m")
    )


def _compared(groups: DataFrame, lists: int, least: float, kind: str) -> DataFrame:
    """Each member's nearest ones within its group: ``(id, other, near)``.  Rows without
    ``near`` join each member to the first one that it reaches by links within the group."""

    def run(batches):
        for batch in batches:
            out = []
            for ids, raw in zip(batch["ids"], batch["raw"]):
                if len(ids) < 2:
                    continue
                ids, rows = np.asarray(ids), _unit(raw)
                near = rows @ rows.T
                np.fill_diagonal(near, -2.0)
                k = min(lists, len(ids) - 1)
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                out.append(pd.DataFrame({"id": np.repeat(ids, k), "other": ids[best.ravel()], "near": np.take_along_axis(near, best, 1).ravel()}))
                linked = near >= least
                some = np.flatnonzero(linked.any(axis=1))
                if len(some):
                    first = smallest_reachable(linked[np.ix_(some, some)])
                    joined = first != np.arange(len(some))
                    out.append(pd.DataFrame({"id": ids[some[joined]], "other": ids[some[first[joined]]], "near": None}).astype({"near": "float64"}))
            if out:
                yield pd.concat(out)

    return groups.select(F.col("m.id").alias("ids"), F.col("m.raw").alias("raw")).mapInPandas(run, f"id {kind}, other {kind}, near double")


def _best(found: DataFrame, lists: int) -> DataFrame:
    """The nearest ``lists`` neighbours of each vector, and all that it is joined to, as rows."""
    n, joined = F.struct((-F.col("near")).alias("far"), "other"), F.col("near").isNull()
    top = F.slice(F.array_sort(F.collect_set(F.when(~joined, n))), 1, lists)
    kept = found.groupBy("id").agg(F.concat(top, F.collect_set(F.when(joined, n))).alias("kept"))
    return kept.select("id", F.explode("kept").alias("n")).select("id", "n.other", (-F.col("n.far")).alias("near"))


def hyperplane_buckets(rows: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """``(bucket, id, raw)``: vectors on the same side of ``bits`` random planes, for each table."""
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["raw"].str.len()):
                planes = np.random.default_rng([seed, size]).standard_normal((size // 8, tables * bits))
                sides = (_unit(part["raw"].tolist()) @ planes > 0).reshape(len(part), tables, bits)
                codes = sides @ (1 << np.arange(bits, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << 32) + (np.int64(size // 8) << 44)
                yield part[["id", "raw"]].assign(buckets=list(codes))

    return rows.mapInPandas(run, f"id {kind}, raw binary, buckets array<long>").select("id", "raw", F.explode("buckets").alias("bucket"))


def tables_for(bits: int, least: float) -> int:
    """Tables of ``bits`` planes in which a pair at cosine ``least`` shares a bucket but for ``LOST``."""
    apart = 1 - (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(LOST) / math.log(apart)) if apart > 0 else 1


def between_groups(buckets: DataFrame, component: DataFrame, most: int = BLOCK) -> DataFrame:
    """Blocks of the buckets with over ``most`` members, so that every two members of different
    groups meet.  Blocks of a bucket's largest group do not meet each other: it is joined already."""
    large = buckets.groupBy("bucket").count().filter(F.col("count") > most).select("bucket")
    labels = component.select(F.col("vertex").alias("id"), F.col("component").alias("group"))
    members = cut_lineage(
        buckets.join(F.broadcast(large), "bucket").join(labels, "id", "left").select("bucket", "id", "raw", F.coalesce("group", "id").alias("group")), "large"
    )
    side = most / 2
    sizes = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "group")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / side).alias("few"), F.ceil(F.max("n") / side).alias("many")
    )
    is_main = F.col("group") == F.col("main.group")
    place = F.xxhash64("id", "bucket")
    own = F.when(is_main, F.col("few") + F.pmod(place, "many")).otherwise(F.pmod(place, "few"))
    last = F.when(is_main, F.col("few")).otherwise(F.col("few") + F.col("many")) - 1
    met = members.join(sizes, "bucket").filter("few > 0").select("bucket", "id", "raw", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("facing"))
    return met.groupBy("bucket", F.least("own", "facing").alias("i"), F.greatest("own", "facing").alias("j")).agg(F.collect_list(F.struct("id", "raw")).alias("m"))


def joins_groups(graph: DataFrame, component: DataFrame) -> bool:
    """Whether vectors of different groups are joined in the graph."""
    ends = [component.select(F.col("vertex").alias(c), F.col("component").alias(f"of_{c}")) for c in ("id", "other")]
    both = graph.filter("near is null").join(ends[0], "id", "left").join(ends[1], "other", "left")
    return not both.filter(F.coalesce("of_id", "id") != F.coalesce("of_other", "other")).isEmpty()


def descend(rows: DataFrame, graph: DataFrame, lists: int, least: float) -> DataFrame:
    """One round: the vectors that list, or are listed by, the same vector are compared."""
    size = rows.select("id", F.length("raw").alias("size"), "raw")
    listed = graph.filter("near is not null")
    ends = listed.select(F.col("other").alias("hub"), "id").unionByName(listed.select(F.col("id").alias("hub"), F.col("other").alias("id"))).distinct()
    kind = rows.schema["id"].dataType.simpleString()
    found = _compared(_grouped(ends.join(size, "id").select("hub", "id", "raw"), "hub"), lists, least, kind)
    return _best(graph.unionByName(found), lists)


def missing_share(rows: DataFrame, component: DataFrame, least: float, sample: int) -> float:
    """Share of vectors with a link to another group, among those with links of ``sample``
    vectors chosen by a hash of their id and compared with every vector.  Each vector counts
    once, so a large group with most of the links does not hide what small ones lack."""
    queries = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    kind = rows.schema["id"].dataType.simpleString()
    by_size = {size: (part["id"].to_numpy(), _unit(part["raw"].tolist())) for size, part in queries.groupby(queries["raw"].str.len())}

    def run(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["raw"].str.len()):
                if size in by_size:
                    ids, vectors = by_size[size]
                    at, q = np.nonzero(_unit(part["raw"].tolist()) @ vectors.T >= least)
                    yield pd.DataFrame({"a": part["id"].to_numpy()[at], "b": ids[q]})

    links = rows.mapInPandas(run, f"a {kind}, b {kind}").filter("a != b")
    ends = [component.select(F.col("vertex").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab"]
    both = links.join(ends[0], "a", "left").join(ends[1], "b", "left")
    each = both.groupBy("b").agg(F.max(F.coalesce(F.col("of_a") != F.col("of_b"), F.lit(True))).alias("misses"))
    row = each.agg(F.count(F.lit(1)).alias("n"), F.count_if("misses").alias("missing")).first()
    return row["missing"] / row["n"] if row["n"] else 0.0


def count_links(members: DataFrame, least: float, side: int = 512) -> DataFrame:
    """Links of every member ``(component, id, raw, copies)`` of a group with all its others,
    as sums over meetings of blocks; copies count each."""
    kind = members.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for i, j, ids, raw, copies, own in zip(*(batch[c] for c in ("i", "j", "id", "raw", "copies", "own"))):
                ids, copies, own = np.asarray(ids), np.asarray(copies), np.asarray(own)
                rows = _unit(raw)
                # Two blocks compare across; a block that meets itself compares within.
                linked = (rows @ rows.T >= least) & ((own[:, None] != own) | (i == j)) & ~np.eye(len(ids), dtype=bool)
                yield pd.DataFrame({"id": ids, "n_links": linked @ copies})

    met = facing_blocks(members, "component", side)
    parts = met.select("i", "j", *[F.col(f"m.{c}").alias(c) for c in ("id", "raw", "copies", "own")]).mapInPandas(run, f"id {kind}, n_links long")
    return parts.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def vector_links(
    vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding",
    lists: int = 10, audit: int = 500, most_missing: float = 0.005, tries: int = 4,
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` per row: how many other vectors have a cosine of at
    least ``least``, and the smallest key reachable by such links.

    Vectors that are null, zero, or hold null or non-finite parts link with nothing, and so do
    rows without a key.  Vectors of different lengths never link.  Equal vectors are compared
    once and count each.  At least ``audit`` vectors are audited, and four times
    the square root of the distinct ones.  Raises ``RecallError`` if, after all tries, more than
    the share ``most_missing`` of those with links lack some.
    """
    spark = vectors.sparkSession
    every = cut_lineage(usable(vectors, key, vector), "vectors")
    same = every.groupBy("raw").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    rows = cut_lineage(same.select(F.col("first").alias("id"), "raw", "copies"), "distinct")
    n = rows.count()
    bits = max(0, round(math.log2(max(n, 1) / BUCKET)))
    tables = tables_for(bits, least)
    sample = max(audit, math.ceil(4 * math.sqrt(n)))
    kind = rows.schema["id"].dataType.simpleString()
    graph = spark.createDataFrame([], f"id {kind}, other {kind}, near double")
    groups = lambda: cut_lineage(connected_components(graph.filter("near is null"), "id", "other"), "groups")
    for attempt in range(tries):
        buckets = hyperplane_buckets(rows.select("id", "raw"), bits, tables, attempt)
        graph = cut_lineage(_best(graph.unionByName(_compared(_grouped(buckets, "bucket"), lists, least, kind)), lists), "neighbours")
        component = groups()
        found = _compared(between_groups(buckets, component), lists, least, kind)
        graph = cut_lineage(_best(graph.unionByName(found), lists), "neighbours")
        settled = False
        while not settled:
            component = groups() if joins_groups(graph, component) else component
            graph = cut_lineage(descend(rows, graph, lists, least), "neighbours")
            settled = not joins_groups(graph, component)
        if missing_share(rows.select("id", "raw"), component, least, sample) <= most_missing:
            break
    else:
        raise RecallError(f"links are missing after {tries} tries")

    members = rows.join(component.withColumnRenamed("vertex", "id"), "id")
    counted = component.withColumnRenamed("vertex", "first").join(count_links(members, least).withColumnRenamed("id", "first"), "first", "left")
    classes = rows.select(F.col("id").alias("first"), "raw", "copies").join(counted, "first", "left").select(
        "raw", F.coalesce("component", "first").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = every.join(classes, "raw").select(F.col("id").alias("_id"), "component", "n_links").dropDuplicates(["_id"])
    component_id = F.coalesce("component", vectors[key])
    return vectors.select(key).join(linked, vectors[key] == F.col("_id"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"), vectors[key].eqNullSafe(component_id).alias("kept")
    )
