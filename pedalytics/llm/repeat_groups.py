"""Groups of equal strings: which repeats of a corpus belong together, with all their places.

Works on the anchors and pieces of ``repeats``. A suffix array over the texts
after the anchors gives intervals of pieces that go on alike. Within each, a
second scan over the texts before the anchors gives those that also come from the
same text. Where both sides stop being equal, the string can't be longer
without losing a place: it and all pieces that hold it form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.repeats import SEED, _divided, _padded, _shared, anchors, prefix_intervals
from pedalytics.llm.tables import stored

PIECE = "struct<seed:bigint,piece:bigint,copies:bigint>"


def equal_parts(
    pieces: list[bytes], cuts: list[int], copies: list[int], least: int, span: int
) -> Iterator[tuple[list[int], int, int]]:
    """Groups (members, bytes before the cut, bytes after it) of pieces that hold one string around their cuts.

    Strings have ``span`` bytes at least, ``least`` of them after the cut. A
    piece with several ``copies`` is a group of its own if no other holds it whole.
    """
    tails = [p[c:] for p, c in zip(pieces, cuts)]
    heads = [p[:c][::-1] for p, c in zip(pieces, cuts)]
    order = np.array(sorted(range(len(pieces)), key=tails.__getitem__))
    by_tail, by_head = np.empty((2, len(pieces)), "i8")
    by_tail[order] = np.arange(len(pieces))
    by_head[sorted(range(len(pieces)), key=heads.__getitem__)] = np.arange(len(pieces))
    (tail_rows, tail_sizes), (head_rows, head_sizes) = _padded(tails), _padded(heads)
    after = _shared(tail_rows[order], tail_sizes[order])
    alone = {i for i, n in enumerate(copies) if n > 1}
    for length, first, last in prefix_intervals(after, least):
        members = order[first : last + 1]
        members = members[by_head[members].argsort()]
        before = _shared(head_rows[members], head_sizes[members])
        # One more than is shared, as strings may begin at the cut.
        for reach, a, b in prefix_intervals(before + 1, max(0, span - length) + 1):
            some = members[a : b + 1]
            places = by_tail[some]
            if after[places.min() : places.max()].min() == length:
                yield some.tolist(), reach - 1, length
                whole = (head_sizes[some] == reach - 1) & (tail_sizes[some] == length)
                alone -= set(some[whole].tolist())
    for i in alone:
        yield [i], len(heads[i]), len(tails[i])


def _grouped(pieces: DataFrame, span: int, most: int) -> DataFrame:
    """The groups within each shard of ``pieces``: group, piece, at (where the string starts in the piece) and size."""

    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        parts, cuts = table["bytes"].to_pylist(), (table["before"].to_numpy() - low).tolist()
        copies = [p["copies"] for p in table["text_key"].to_pylist()]
        groups, which, at, size = [], [], [], []
        for members, reach, length in equal_parts(parts, cuts, copies, span - (high - low), span):
            i = members[0]
            name = blake2b(parts[i][cuts[i] - reach : cuts[i] + length], digest_size=16).hexdigest()
            groups += [name] * len(members)
            which += members
            at += [cuts[m] - reach for m in members]
            size += [reach + length] * len(members)
        held = table["text_key"].combine_chunks().take(pa.array(which, pa.int64()))
        return pa.table({"group": pa.array(groups, pa.string()), "piece": held, "at": pa.array(at, pa.int32()), "size": pa.array(size, pa.int32())})

    shards = pieces.count() // max(1, most // 10) + 1
    dealt = pieces.withColumn("shard", F.pmod("seed", F.lit(shards)))
    return dealt.groupBy("low", "high", "shard").applyInArrow(compare, f"group string, piece {PIECE}, at int, size int")


def repeat_groups(docs: DataFrame, span: int = 200, most: int = 50_000) -> DataFrame:
    """Strings of ``span`` bytes or more that occur several times in ``docs`` (doc_id, text), with all their places.

    Returns group (a hash of the string), doc_id, start and end in bytes, one
    row per place. For every repeated string of ``span`` bytes there is a group
    that holds it at all its places and nowhere else. A group's string has at most
    ``2 * span - 80`` bytes; a longer repeat is a chain of overlapping groups.
    Texts of over half a megabyte are read in blocks, and a string across the edge
    of two blocks may be given by a shorter one. NULL texts and texts shorter than ``span``
    have no rows, repeated rows are copies of each other, and an empty table
    gives no rows. ``most`` is the number of different pieces in one suffix array.
    """
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("bytes"))
    found = anchors(texts, span)
    twice = stored(found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"), "group-seeds")
    known = stored(found.join(twice, "seed"), "group-anchors")
    place = F.struct("text_key", (F.col("anchor") - F.col("before")).alias("start"), "before", "size")
    counted = known.groupBy("seed", "piece").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    counted = stored(counted.select(F.struct("seed", "piece", "copies").alias("piece"), "first.*"), "group-pieces")
    places = known.select("seed", F.col("piece").alias("p"), "text_key", (F.col("anchor") - F.col("before")).alias("start")).distinct()
    same = (F.col("seed") == F.col("piece.seed")) & (F.col("p") == F.col("piece.piece"))
    places = places.join(counted.select("piece"), same).select("piece", "text_key", "start")

    by_text = counted.groupBy("text_key").agg(F.collect_list(F.struct("piece", "start", "before", "size")).alias("w"))
    read = texts.dropDuplicates(["text_key"]).join(by_text, "text_key").select(
        F.explode(F.transform("w", lambda x: F.struct(
            x["piece"].alias("piece"), x["before"].alias("before"),
            F.substring("bytes", (x["start"] + 1).cast("int"), x["size"]).alias("bytes"),
        ))).alias("x")
    ).select("x.*")
    # The names that dividing pieces goes by: here a piece is its own text.
    pieces = read.select(
        F.col("piece").alias("text_key"), F.lit(0).cast("long").alias("start"), "before", F.col("piece.seed").alias("seed"),
        "bytes", F.lit(0).alias("low"), F.lit(span - SEED).alias("high"),
    )
    out = None
    while True:
        pieces, places = stored(pieces, "group-compared"), stored(places, "group-places")
        large = pieces.groupBy("seed").count().where(F.col("count") > most).select("seed")
        some = not large.isEmpty()
        groups = _grouped(pieces.join(large, "seed", "left_anti") if some else pieces, span, most)
        at = groups.join(places, "piece").select("group", "text_key", (F.col("start") + F.col("at")).alias("start"), "size")
        out = at if out is None else out.union(at)
        if not some:
            break
        halves = stored(_divided(pieces.join(large, "seed"), span), "group-halves")
        same = ["seed", "bytes", "before", "low", "high"]
        merged = halves.groupBy(*same).agg(F.sum("text_key.copies").alias("copies"))
        name = F.struct(F.xxhash64("seed", "before", "bytes").alias("seed"), F.xxhash64("bytes", "before", "seed").alias("piece"), "copies")
        merged = stored(merged.withColumn("half", name), "group-merged")
        moved = halves.join(merged, same).select(F.col("text_key").alias("piece"), "half", F.col("start").alias("_from"))
        places = places.join(moved, "piece").select(F.col("half").alias("piece"), "text_key", (F.col("start") + F.col("_from")).alias("start"))
        pieces = merged.select(F.col("half").alias("text_key"), F.lit(0).cast("long").alias("start"), "before", "seed", "bytes", "low", "high")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return out.join(rows, "text_key").select("group", "doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
