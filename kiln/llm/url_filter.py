"""URL filter: ordered host and path rules first, a path-template tree for the rest.

The tree is learned from the urls themselves.  Segments that vary (numbers, long hex,
or values that are rare among a host's paths) become wildcards; branches of a host whose
labels look alike are merged; a template is rejected when the smoothed share of good urls
among its labelled ones is low.  Labels are the caller's, and for other urls the verdict of
a rule that decides them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Decides urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeOptions:
    #: A segment stays literal if at least this share of its host's paths has it at that depth.
    literal_share: float = 0.02
    #: Deeper segments are one wildcard.
    depth: int = 8
    #: Branches merge when their good shares differ by less than so many standard errors.
    alike: float = 1.96
    #: Smoothing: as many labelled urls with the parent's good share are added to each template.
    weight: float = 4.0
    #: Templates with a smoothed good share below this are rejected.
    least_purity: float = 0.2


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty for nulls and other urls."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null."""
    fits = lambda r: ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
    made = lambda r: F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), made(r)) for r in sorted(rules, key=lambda r: -len(r.name))])


def shape_of(path: Column) -> Column:
    """Path with long hex runs and numbers as wildcards."""
    return F.regexp_replace(path, r"[0-9a-f]{16,}|[0-9]+", "*")


def judged_templates(shapes: DataFrame, options: TreeOptions = TreeOptions()) -> DataFrame:
    """Template, labels and verdict of each ``(host, shape)`` row of ``shapes``, which counts
    its ``urls`` and the ``good`` and ``bad`` ones among those labelled."""
    o = options
    parts = F.split("shape", "/")
    cut = F.when(F.size(parts) > o.depth, F.concat(F.slice(parts, 1, o.depth), F.array(F.lit("*")))).otherwise(parts)
    rows = shapes.withColumn("parts", cut)

    # A host keeps at most 1 / literal_share literals a depth, so its list is short.
    places = rows.select("host", "urls", F.posexplode("parts").alias("at", "part"))
    seen = places.groupBy("host", "at", "part").agg(F.sum("urls").alias("urls"))
    total = seen.groupBy("host", "at").agg(F.sum("urls").alias("all_urls"))
    literals = (
        seen.join(total, ["host", "at"])
        .filter(F.col("urls") >= F.greatest(F.lit(2), F.col("all_urls") * o.literal_share))
        .groupBy("host")
        .agg(F.collect_set(F.concat_ws(":", "at", "part")).alias("literals"))
    )
    known = F.coalesce("literals", F.array().cast("array<string>"))
    general = F.transform("parts", lambda part, i: F.when(F.array_contains(known, F.concat_ws(":", i, part)), part).otherwise("*"))
    # Opening the last literal of a template gives its parent, up to the one of wildcards only.
    rank_of = F.filter(F.transform("general", lambda part, i: F.when((part != "*") & (part != ""), i)), lambda i: i.isNotNull())
    opened = lambda level: F.array_join(
        F.transform("general", lambda part, i: F.when((part != "") & F.array_contains(F.slice(F.reverse("named"), 1, level), i), "*").otherwise(part)), "/"
    )
    placed = (
        rows.join(literals, "host", "left")
        .withColumn("general", general)
        .withColumn("named", rank_of)
        .select(
            "host", "shape", "good", "bad",
            F.concat(F.transform(F.sequence(F.lit(0), F.size("named")), opened), F.array(F.lit(None).cast("string"))).alias("line"),
        )
    )

    # Counts of every template and of all above it; the last, without a path, is the host.
    templates = placed.groupBy("host", "line").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    lines = templates.select("host", "line", "good", "bad", F.posexplode("line").alias("level", "node"))
    nodes = lines.groupBy("host", "node").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counted = lines.select("host", "line", "level", "node").join(
        nodes.withColumnRenamed("host", "_host").withColumnRenamed("node", "_node"),
        (F.col("host") == F.col("_host")) & F.col("node").eqNullSafe(F.col("_node")),
    )
    branches = counted.groupBy("host", "line").agg(F.sort_array(F.collect_list(F.struct("level", "node", "good", "bad")), asc=False).alias("up"))

    def smoothed(above: Column, node: Column) -> Column:
        return (node["good"] + above * o.weight) / (node["good"] + node["bad"] + o.weight)

    own, parent = F.element_at("up", -1), F.element_at("up", -2)
    n, m = own["good"] + own["bad"], parent["good"] + parent["bad"]
    pooled = F.try_divide(parent["good"], m)
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), n))
    # A branch that labels don't tell from its siblings is judged with them.
    alike = F.coalesce(F.abs(F.try_divide(own["good"], n) - pooled) <= o.alike * error, F.lit(False)) & parent["node"].isNotNull()
    merged = F.when(alike, F.slice("up", 1, F.size("up") - 1)).otherwise(F.col("up"))
    judged = branches.select(
        "host", "line",
        F.when(alike, parent["node"]).otherwise(own["node"]).alias("branch"),
        F.aggregate(merged, F.lit(0.5), smoothed).alias("purity"),
    )
    return placed.select("host", "shape", "line").join(judged, ["host", "line"]).select(
        "host", "shape", "branch", "purity", F.when(F.col("purity") < o.least_purity, "block").otherwise("allow").alias("tree_verdict")
    )


def filter_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", options: TreeOptions = TreeOptions(), label: str | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The verdict is that of the longest fitting rule, else the template tree's.  The tree learns
    from the column ``label``, "allow" or "block", and where it is null from the rules.  A template's
    purity leans towards its parent's, so one without labels is judged by its neighbours;
    it is 0.5 on a host without any.  Null urls and urls without ``://`` have an empty
    host and path and are judged together.  Columns of ``pages`` with one of these names are
    replaced, all others kept; repeated rows count each time.
    """
    made = ["host", "path", "rule", "verdict", "template", "purity"]
    kept = [c for c in pages.columns if c.lower() not in made]
    link = F.col(url)
    given = F.col(label) if label else F.lit(None).cast("string")
    urls = pages.select(*kept, host_of(link).alias("_host"), path_of(link).alias("_path"), given.alias("_label"))
    urls = urls.withColumn("_fit", matching_rule(F.col("_host"), F.col("_path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))
    urls = urls.withColumn("_shape", shape_of(F.col("_path")))
    is_a = lambda verdict: F.count(F.when(F.coalesce("_label", "_fit.verdict") == verdict, 1))
    shapes = urls.groupBy(F.col("_host").alias("host"), F.col("_shape").alias("shape")).agg(
        F.count(F.lit(1)).alias("urls"), is_a("allow").alias("good"), is_a("block").alias("bad")
    )
    judged = judged_templates(shapes, options)
    judged = judged.select(*[F.col(c).alias(f"_{c}") for c in judged.columns])
    return urls.join(judged, ["_host", "_shape"], "left").select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", "_tree_verdict").alias("verdict"), F.col("_branch").alias("template"), F.col("_purity").alias("purity"),
    )
