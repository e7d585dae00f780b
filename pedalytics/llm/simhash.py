"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Similar texts get 64-bit fingerprints that differ in few bits. To find all
pairs within ``r`` bits, the fingerprint is cut into ``r + 1`` blocks: in a
close pair at least one block is equal. Large tables take more blocks, of which
then several are equal, so that shards share more bits. Each choice of equal
blocks has a tree of its own that partitions fingerprints by the blocks'
Hamming distance to vantage points. As the distance looked for is zero there,
the triangle inequality leaves exactly one shard to search, and no shard is
copied. Inside a shard, a vantage-point tree over the whole fingerprint halves
the points by distance; only points within ``r`` of the boundary are compared
across it.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.components import components
from pedalytics.llm.tables import corpus_table, stored


def fingerprint(text: str | None, width: int = 3) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(width)))] or [b" ".join(words)]
    votes = np.zeros(64, "int64")
    for i in range(0, len(shingles), 50_000):
        part = shingles[i : i + 50_000]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(42)), "<u8", len(part))
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view("<i8")[0])


class VantageSearch:
    """Groups the points of one shard that chains of steps of ``radius`` bits join."""

    def __init__(self, points: np.ndarray, radius: int, leaf: int = 256):
        self.points, self.radius, self.leaf = points, radius, leaf
        self.group = np.arange(len(points))

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        rows = max(1, 2_000_000 // max(len(b), 1))
        for k in range(0, len(a), rows):
            some = a[k : k + rows]
            close = np.bitwise_count(self.points[some, None] ^ self.points[b]) <= self.radius
            for i in np.flatnonzero(close.any(axis=1)):
                groups = np.append(self.group[b[close[i]]], self.group[some[i]])
                if (groups != groups[0]).any():
                    self.group[np.isin(self.group, groups)] = groups.min()

    def _across(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a) * len(b) > self.leaf**2 and len(a) > 1:
            vantage = self.points[a[len(a) // 2]]
            da, db = (np.bitwise_count(self.points[x] ^ vantage).astype(int) for x in (a, b))
            edge = int(np.median(da))
            if (near := da <= edge).any() and not near.all():
                self._across(a[near], b[db <= edge + self.radius])
                self._across(a[~near], b[db > edge - self.radius])
                return
        self._compare(a, b)

    def across(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Groups by the steps from ``a`` to ``b`` alone."""
        self._across(a, b)
        return self.group

    def search(self, own: np.ndarray | None = None) -> np.ndarray:
        own = np.arange(len(self.points)) if own is None else own
        if len(own) > self.leaf:
            d = np.bitwise_count(self.points[own] ^ self.points[own[len(own) // 2]]).astype(int)
            edge = int(np.median(d))
            if (near := d <= edge).any() and not near.all():
                self.search(own[near])
                self.search(own[~near])
                self._across(own[near & (d > edge - self.radius)], own[~near & (d <= edge + self.radius)])
                return self.group
        self._compare(own, own)
        return self.group


def shared_bits(radius: int, extra: int) -> list[int]:
    """Masks of which fingerprints within ``radius`` bits agree on at least one.

    The 64 bits are cut into ``radius`` + 1 + ``extra`` blocks. Differences touch at
    most ``radius`` of them, so some ``extra`` + 1 blocks are equal throughout.
    """
    count = radius + 1 + extra
    blocks = [(1 << 64 * (b + 1) // count) - (1 << 64 * b // count) for b in range(count)]
    return [sum(chosen) for chosen in combinations(blocks, extra + 1)]


def shards(fingerprints: Column, masks: list[int], levels: int) -> Column:
    """The shard of a fingerprint in the tree of each mask: its distances, under the mask, to ``levels`` vantage points."""
    rng, out = random.Random(64), []
    signed = lambda bits: F.lit(bits - (1 << 64) if bits >> 63 else bits)
    for tree, mask in enumerate(masks):
        seen = fingerprints.bitwiseAND(signed(mask))
        away = [F.bit_count(seen.bitwiseXOR(signed(rng.getrandbits(64) & mask))) for _ in range(levels)]
        out.append(F.struct(F.lit(tree).alias("tree"), F.xxhash64(F.lit(tree), *away).alias("shard")))
    return F.array(*out)


def blocks_beyond(rows: int, radius: int, shard_rows: int) -> int:
    """How many blocks more than ``radius`` + 1 it takes for a shard's shared bits to tell ``rows`` random fingerprints apart."""
    extra = 0
    while rows / 2 ** (64 * (extra + 1) / (radius + 1 + extra)) > shard_rows:
        extra += 1
    return extra


def block_pairs(dealt: DataFrame, most: int) -> DataFrame:
    """Cut the shards of ``dealt`` (fp, tree, shard) into blocks of about ``most`` rows.

    Each row comes once for every pair (first, second) of blocks that its own
    ``block`` is part of; a shard of up to ``most`` rows is one block.
    """
    parts = F.ceil(F.col("count") / most).cast("int").alias("parts")
    large = dealt.groupBy("tree", "shard").count().where(F.col("count") > most).select("tree", "shard", parts)
    cut = dealt.join(stored(large, "simhash-large-shards"), ["tree", "shard"], "left").fillna(1, "parts")
    cut = cut.withColumn("block", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    ends = F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    return cut.select("fp", "tree", "shard", "block", *ends)


def near_links(prints: DataFrame, radius: int, shard_rows: int = 2000, most: int = 20_000, extra: int | None = None) -> DataFrame:
    """Links (a, b) that join all distinct ``fp`` of ``prints`` within ``radius`` bits of each other.

    A group of ``n`` points in a shard gives ``n - 1`` links, not all its pairs.
    As the table grows the trees get deeper and shards share more bits (``extra``,
    see ``shared_bits``), so that they keep their size. Close fingerprints can still fill one; beyond ``most`` rows it is cut into blocks,
    and each pair of blocks is compared in a task of its own.
    """
    rows = max(prints.count(), 1)
    extra = blocks_beyond(rows, radius, shard_rows) if extra is None else extra
    levels = max(0, min(8 * (extra + 1), math.ceil(math.log(rows / shard_rows, 6))))

    def link(pair: pa.Table) -> pa.Table:
        points = np.ascontiguousarray(pair["fp"].to_numpy())
        search = VantageSearch(points.view("u8"), radius)
        if (first := pair["first"][0].as_py()) == pair["second"][0].as_py():
            group = search.search()
        else:
            own = pair["block"].to_numpy() == first
            group = search.across(np.flatnonzero(own), np.flatnonzero(~own))
        joined = group != np.arange(len(points))
        return pa.table({"a": points[joined], "b": points[group[joined]]})

    dealt = prints.select("fp", F.explode(shards(F.col("fp"), shared_bits(radius, extra), levels)).alias("at"))
    pairs = block_pairs(dealt.select("fp", "at.*"), most)
    return pairs.groupBy("tree", "shard", "first", "second").applyInArrow(link, "a long, b long")


def group_near_copies(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of close fingerprints.

    Returns doc_id, text_key (a hash of the text), fp, root (a fingerprint that
    names the group) and component_id (the group's smallest doc_id, NULL if it
    has none). Texts without words, NULL included, have fingerprint 0 and are
    linked like others. An empty table gives no rows. Equal fingerprints are
    reduced to one before the search, however many documents share them.
    """

    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, width) for t in batch], dtype="int64")

    fp = F.pandas_udf(prints, "long")("text").alias("fp")
    known = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fp), "simhash-fingerprints")
    distinct = known.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return known.join(rooted.select("fp", "root").join(named, "root"), "fp")


def drop_near_copies(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and any others) with one row of each group: its smallest doc_id, or one without if none has any."""
    groups = group_near_copies(docs, width, radius)
    stays = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("s")).select("s.*")
    stays = stays.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    rows = docs.select(F.xxhash64("text").alias("_of"), F.struct("*").alias("_row"))
    kept = rows.join(stays, (F.col("_of") == F.col("_key")) & F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    # Of repeated rows, which agree in id and text, one stays.
    return kept.groupBy("_of", "_key", "_id").agg(F.first("_row").alias("_row")).select("_row.*")


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document."""
    groups = group_near_copies(corpus_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
