"""Secrets in texts, found through an inverted index of trigrams.

Each rule's pattern gives a Boolean query over trigrams it cannot do without.  The index
holds, per trigram, a compressed posting list: bitmaps over hashed document slots.
Intersecting and uniting postings leaves each rule's candidates, and only those run the
pattern.  A rule without mandatory trigrams runs it over every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.slots import has_bit, slot
from kiln.llm.trigrams import trigram_query

#: Slots of a posting list; 2**22 take 512 KB a trigram.  More documents than slots make
#: candidates less selective, never incomplete.
SLOTS = 1 << 22
MASK = "[secret]"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches of one text that are folded into one list.
CHUNK = 128


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` has at least ``least`` characters.  The pattern means
    the same to Python's parser, which only derives trigrams, and to Spark's matcher."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 18)
# Runs under 16 characters fail anyway, so asking for 16 finds the same spans faster.
HEX = Rule("hex", r"[0-9a-f]{16,}", 0, 16)
BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_index(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Postings ``(trigram, bucket, bits)`` of the given trigrams over all texts, case ignored."""
    terms = F.array(*[F.lit(t) for t in trigrams])
    low = F.lower(F.col(text))
    held = docs.select(
        slot(F.col(key), slots=slots).alias("slot"),
        F.explode(F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in trigrams]))).alias("trigram"),
    ) if trigrams else docs.select(F.lit(1).alias("slot"), F.explode(terms.cast("array<string>")).alias("trigram"))
    return held.groupBy("trigram", F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """One row per bucket with a bitmap column ``in_<kind>`` for each rule: the postings of
    an alternative are intersected, the alternatives of a rule united."""
    needs = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("choice"), F.lit(len(grams)).alias("needed"), F.array(*map(F.lit, grams)).alias("grams"))
        for kind, query in queries.items() for n, grams in enumerate(query)
    ])
    all_held = (
        index.select("*", F.explode(F.filter(needs, lambda x: F.array_contains(x["grams"], F.col("trigram")))).alias("need"))
        .groupBy("need.kind", "need.choice", "need.needed", "bucket")
        .agg(F.count(F.lit(1)).alias("held"), F.bitmap_and_agg("bits").alias("bits"))
        .filter("held = needed")
    )
    return all_held.groupBy("bucket").agg(
        *[F.bitmap_or_agg(F.when(F.col("kind") == kind, F.col("bits")).otherwise(F.unhex(F.lit("")))).alias(f"in_{kind}") for kind in queries]
    )


def _chunks(items: Column) -> Column:
    """An array cut into arrays of at most CHUNK items.  Folding over chunks, then within
    each, keeps lists that grow during a fold short."""
    count = F.ceil(F.size(items) / CHUNK).cast("int")
    return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")), lambda i: F.slice(items, i * CHUNK + 1, CHUNK))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's leftmost matches that don't overlap, counted in characters."""
    # What lies between the matches gives their places.
    between = F.split(text, rule.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = lambda hit: F.regexp_extract(hit, rule.pattern, rule.group) if rule.group else hit

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        more = part["hit"].isNotNull() & (F.length(value(part["hit"])) >= rule.least)
        return F.struct(end.alias("at"), F.when(more, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).cast(SPANS).alias("spans"))

    def chunk_step(state: Column, chunk: Column) -> Column:
        done = F.aggregate(chunk, F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans")), step)
        return F.struct(done["at"].alias("at"), F.concat(state["lists"], F.array(done["spans"])).alias("lists"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("lists"))
    parts = F.arrays_zip(between.alias("between"), hits.alias("hit"))
    found = F.aggregate(_chunks(parts), start, chunk_step, lambda state: F.flatten(state["lists"]))
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(SPANS))


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES, slots: int = SLOTS, out: str = "secrets"
) -> DataFrame:
    """``docs`` with the array column ``out`` of ``(start, rank, end, kind)`` in order of
    start, then of the rules; offsets are in characters, the end exclusive.

    Null and empty texts have no secrets.  Null and repeated keys are allowed: they share a
    slot, and every candidate is verified on its own text.  Other columns are kept.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    body = F.coalesce(F.col(text), F.lit(""))
    if queries:
        grams = sorted({g for q in queries.values() for alternative in q for g in alternative})
        lists = candidates(trigram_index(docs, grams, key, text, slots), queries)
        at = slot(F.col(key), slots=slots)
        rows = docs.join(F.broadcast(lists.withColumnRenamed("bucket", "_bucket")), F.bitmap_bucket_number(at) == F.col("_bucket"), "left")
        rows = rows.select(*[docs[c] for c in docs.columns], *[has_bit(F.col(f"in_{k}"), F.bitmap_bit_position(at)).alias(f"_may_{k}") for k in queries])
    else:
        rows = docs
    spans = [
        F.when(F.col(f"_may_{r.kind}"), _spans(body, r, i)).otherwise(F.array().cast(SPANS))
        if r.kind in queries else _spans(body, r, i)
        for i, r in enumerate(rules)
    ]
    return rows.withColumn(out, F.array_sort(F.concat(*spans))).drop(*[f"_may_{k}" for k in queries])


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", mask: str = MASK, **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans get one
    mask.  Texts without secrets, nulls included, stay as they are, and so do all columns."""
    found = find_secrets(docs, key, text, out="_secrets", **options)
    body = F.col(text)

    def chunk_step(state: Column, spans: Column) -> Column:
        # Places are looked up in the chunk's own stretch of the text, not in all of it.
        first = state["at"]
        stretch = F.substring(body, first + 1, F.greatest(F.array_max(F.transform(spans, lambda s: s["end"])) - first, F.lit(0)))

        def step(inner: Column, pair: Column) -> Column:
            span, near = pair["span"], pair["near"]
            gap = F.substring(near, inner["at"] - first + 1, span["start"] - inner["at"])
            return F.struct(
                F.greatest(inner["at"], span["end"]).alias("at"),
                F.when(span["start"] >= inner["at"], F.concat(inner["out"], gap, F.lit(mask))).otherwise(inner["out"]).alias("out"),
            )

        zero = F.struct(first.alias("at"), F.lit("").alias("out"))
        # One array holds the stretch, so that it is cut from the text once a chunk.
        done = F.aggregate(F.flatten(F.transform(F.array(stretch), lambda near: F.transform(spans, lambda span: F.struct(span.alias("span"), near.alias("near"))))), zero, step)
        return F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(
        _chunks(F.col("_secrets")), start, chunk_step,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(body, s["at"] + 1, F.length(body))),
    )
    return found.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(body)).drop("_secrets")
