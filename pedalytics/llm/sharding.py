"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree from its key alone. At each level every child draws
``-ln(u) / weight``, where ``u`` is a hash of the key and the child, and the
smallest draw wins, so a child gets rows in proportion to its weight. Other
children's draws don't depend on a child's weight. When a weight changes, rows
therefore only move into or out of the subtree whose weight changed; a shard
that is added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, text_or_empty


class Leaf(NamedTuple):
    """One shard and its place in the tree; names are unique within their parent."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> list[Leaf]:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and regions in order."""
    per_region = shards_per_rack * racks_per_region
    return [Leaf(s // per_region, s % per_region // shards_per_rack, s) for s in range(shards)]


def with_new_region(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard in a region of its own, so no other subtree changes weight."""
    return [*tree, Leaf(max(x.region for x in tree) + 1, 0, max(x.shard for x in tree) + 1, weight)]


def _draw(key: Column, children: dict[int, float], *path: int) -> Column:
    """The child with the smallest weighted draw; ``path`` names the parent."""
    draws = []
    for child, weight in sorted(children.items()):
        h = F.xxhash64(key, *[F.lit(x) for x in (*path, child)])
        u = (F.shiftrightunsigned(h, 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(u) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard that ``key`` descends to. Equal keys, NULL included, share a shard."""
    regions: dict[int, float] = defaultdict(float)
    racks: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
    for x in tree:
        if x.weight > 0:
            regions[x.region] += x.weight
            racks[x.region][x.rack] += x.weight
            shards[x.region, x.rack][x.shard] = x.weight
    if not regions:
        raise ValueError("the tree has no shard of positive weight")

    def pick(chosen: Column, options: dict[int, Column]) -> Column:
        (_, out), *rest = sorted(options.items())
        for name, column in rest:
            out = F.when(chosen == name, column).otherwise(out)
        return out

    region = _draw(key, regions)
    return pick(
        region,
        {
            r: pick(_draw(key, racks[r], r), {k: _draw(key, shards[r, k], r, k) for k in racks[r]})
            for r in regions
        },
    )


def number_within_shards(rows: DataFrame, by: list[str], buckets: int = 512) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0 without a gap.

    Each shard is cut into hash buckets; a bucket starts where the rows of the
    buckets before it end. So no task orders a whole shard. Rows that agree in
    all of ``by`` are interchangeable.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "_bucket")
        .count()
        .select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(*by))
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, ["shard", "_bucket"])
        .withColumn("slot", F.col("_start") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_start")
    )


def assign_shards(docs: DataFrame, tree: list[Leaf], grown: list[Leaf] | None = None) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in a shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard,
    slot and grown_shard (the shard under ``grown``). A NULL text counts as
    empty; repeated rows share a shard and get slots of their own; rows without
    a doc_id share a shard; an empty table gives no rows. Other columns of
    ``docs`` are ignored.
    """
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_within_shards(rows, ["doc_id", "text_crc32", "size"])


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards, and where each would be with a 41st."""
    tree = even_tree(40)
    placed = assign_shards(corpus_table(spark, root, "documents"), tree, with_new_region(tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
