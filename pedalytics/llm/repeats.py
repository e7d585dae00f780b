"""Removing long strings that repeat anywhere in a corpus, by sparse suffix arrays.

Every string of ``span`` bytes picks an anchor: the place of the smallest hash
of ``SEED`` bytes within it. Equal strings pick the same place, so it is enough
to sort the suffixes that start at anchors, about one byte in sixty. An anchor
comes with its piece, the text of all the strings that picked it.

* Anchors whose seed occurs once can't repeat and are dropped.
* Equal pieces are counted, not compared; a piece that occurs twice repeats as
  a whole, however many copies there are.
* What is left goes to suffix arrays, sharded by seed: suffixes are sorted, a
  scan with a stack turns the common prefixes of neighbours into the tree of
  intervals that share a prefix, and within each interval the text to the left
  tells which occurrences go on together before the anchor. An interval gives
  all its occurrences, not just neighbours in the array.

A seed with more different pieces than one task should hold is divided by what
surrounds it, until each part fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, stored, text_or_empty

SEED = 80
_BLOCK = 1 << 19
_PLACE = (1 << 20) - 1
ANCHORS = "text_key long, anchor long, before int, size int, seed long, piece long"


class Rolling(NamedTuple):
    """Tables for hashing any substring from running sums, modulo 2^64."""

    codes: np.ndarray
    powers: np.ndarray
    inverse: np.ndarray

    @classmethod
    def make(cls) -> Rolling:
        codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype="u8")
        base = 0x9E3779B97F4A7C15
        power = lambda x: np.cumprod(np.full(_BLOCK + 1024, x, "u8")) * np.uint64(pow(x, -1, 1 << 64))
        return cls(codes, power(base), power(pow(base, -1, 1 << 64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def find_anchors(text: np.ndarray, rolling: Rolling, span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, bytes before it in its piece, size, seed hash and piece hash, for each block of a text."""
    width = span - SEED + 1
    for low in range(0, len(text) - span + 1, _BLOCK - span):
        part = text[low : low + _BLOCK - 1]
        n = len(part)
        if n < span:
            return
        sums = np.zeros(n + 1, "u8")
        np.cumsum(rolling.codes[part] * rolling.powers[:n], out=sums[1:])
        seeds = _mixed((sums[SEED:] - sums[: n - SEED + 1]) * rolling.inverse[: n - SEED + 1])
        # The place in the low bits makes the first of equal hashes the smallest.
        least = seeds & np.uint64(~_PLACE & (1 << 64) - 1) | np.arange(len(seeds), dtype="u8")
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        chosen = (least & np.uint64(_PLACE)).astype("i8")
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        end = np.append(first[1:], len(chosen)) - 1 + span
        anchor = chosen[first]
        whole = _mixed((sums[end] - sums[first]) * rolling.inverse[first] + (anchor - first).astype("u8"))
        yield anchor + low, anchor - first, end - first, seeds[anchor].view("i8"), whole.view("i8")


def anchors(texts: DataFrame, span: int) -> DataFrame:
    """The anchors of ``texts`` (text_key, bytes)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling.make()
        names = [c.split()[0] for c in ANCHORS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        for batch in batches:
            found: list[tuple] = []
            rows = 0
            for key, value in zip(batch["text_key"].to_pylist(), batch["bytes"]):
                for part in find_anchors(np.frombuffer(value.as_buffer(), "u1"), rolling, span):
                    found.append((np.full(len(part[0]), key), *part))
                    rows += len(part[0])
                if rows > 200_000:
                    yield pa.record_batch([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), types)], names)
                    found, rows = [], 0
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), types)], names)

    return texts.where(F.octet_length("bytes") >= span).mapInArrow(find, ANCHORS)


def prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (prefix length, first, last) of a suffix array whose neighbours share ``shared`` bytes."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*shared.tolist(), 0]):
        start = i
        while stack and stack[-1][0] > length:
            deep, start = stack.pop()
            yield deep, start, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def _padded(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), "i8", len(parts))
    width = max(int(sizes.max()), 1)
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), "u1").reshape(-1, width), sizes


def _shared(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the next."""
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))


def repeated_parts(pieces: list[bytes], cuts: list[int], least: int, span: int) -> list[tuple[int, int, int]]:
    """Parts (piece, start, end) of at least ``span`` bytes that another piece holds around its own cut.

    Pieces that agree in ``least`` bytes after the cut are compared.
    """
    tails = [p[c:] for p, c in zip(pieces, cuts)]
    heads = [p[:c][::-1] for p, c in zip(pieces, cuts)]
    order = np.array(sorted(range(len(pieces)), key=tails.__getitem__))
    by_head = np.empty(len(pieces), "i8")
    by_head[sorted(range(len(pieces)), key=heads.__getitem__)] = np.arange(len(pieces))
    (tail_rows, tail_sizes), (head_rows, head_sizes) = _padded(tails), _padded(heads)
    found = []
    for length, first, last in prefix_intervals(_shared(tail_rows[order], tail_sizes[order]), least):
        members = order[first : last + 1]
        members = members[by_head[members].argsort()]
        left = np.pad(_shared(head_rows[members], head_sizes[members]), 1)
        left = np.maximum(left[1:], left[:-1])
        for m, reach in zip(members.tolist(), left.tolist()):
            if reach + length >= span:
                found.append((m, cuts[m] - reach, cuts[m] + length))
    return found


def _divided(pieces: DataFrame, span: int) -> DataFrame:
    """Each piece cut in two by where its strings lie around the anchor, with longer seeds.

    ``low`` and ``high`` bound the bytes that a string may have before the anchor.
    All strings within the bounds share the text from ``low`` bytes before the
    anchor on, ``span - (high - low)`` bytes; that is the new seed.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(
        F.struct(F.col("low").alias("l"), middle.alias("h")), F.struct((middle + 1).alias("l"), F.col("high").alias("h"))
    )
    most = F.least("before", "half.h")
    fewest = F.greatest(F.col("before") + span - F.length("bytes"), F.col("half.l"))
    cut = (
        pieces.select("*", F.explode(halves).alias("half"))
        .withColumns({"_most": most, "_fewest": fewest})
        .where("_most >= _fewest")
        .withColumn("_from", F.col("before") - F.col("_most"))
        .withColumn("bytes", F.substring("bytes", F.col("_from") + 1, F.col("_most") - F.col("_fewest") + span))
    )
    seed = F.substring("bytes", F.col("_most") - F.col("half.l") + 1, span - F.col("half.h") + F.col("half.l"))
    return cut.select(
        "text_key", (F.col("start") + F.col("_from")).alias("start"), F.col("_most").alias("before"),
        F.xxhash64(seed, "half").alias("seed"), "bytes", F.col("half.l").alias("low"), F.col("half.h").alias("high"),
    )


def compare_pieces(pieces: DataFrame, span: int, most: int = 50_000) -> DataFrame:
    """Repeated parts (text_key, start, end) of ``pieces``, which are all different within a seed.

    ``pieces`` has text_key, start (of the piece in its text), before (bytes up
    to the anchor), seed, bytes, low and high (see ``_divided``).
    """
    out = []
    while True:
        pieces = stored(pieces, "repeat-pieces")
        sizes = pieces.groupBy("seed").count()
        large = sizes.where(F.col("count") > most).select("seed")
        some = not large.isEmpty()
        shards = pieces.count() // max(1, most // 10) + 1  # several small seeds each; only a large seed fills one

        def compare(table: pa.Table) -> pa.Table:
            low, high = table["low"][0].as_py(), table["high"][0].as_py()
            starts = table["start"].to_numpy()
            cuts = (table["before"].to_numpy() - low).tolist()
            found = repeated_parts(table["bytes"].to_pylist(), cuts, span - (high - low), span)
            which, a, b = (np.array(x, "i8") for x in zip(*found)) if found else [np.empty(0, "i8")] * 3
            return pa.table({"text_key": table["text_key"].to_numpy()[which], "start": starts[which] + a, "end": starts[which] + b})

        small = pieces.join(large, "seed", "left_anti") if some else pieces
        dealt = small.withColumn("shard", F.pmod("seed", F.lit(shards)))
        out.append(dealt.groupBy("low", "high", "shard").applyInArrow(compare, "text_key long, start long, end long"))
        if not some:
            break
        halves = stored(_divided(pieces.join(large, "seed"), span), "repeat-halves")
        # Equal halves repeat whole; one of each is still compared with the rest.
        same = ["seed", "bytes", "before"]
        counted = halves.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "start", "low", "high")).alias("at"))
        counted = stored(counted, "repeat-halves-counted")
        whole = halves.join(counted.where("n > 1").select(*same), same, "left_semi")
        out.append(whole.select("text_key", "start", (F.col("start") + F.length("bytes")).alias("end")))
        again = counted.groupBy("seed").count().where("count > 1").select("seed")
        pieces = counted.join(again, "seed", "left_semi").select("at.*", "before", "seed", "bytes")
    parts = out[0]
    for more in out[1:]:
        parts = parts.union(more)
    return parts


def repeated_spans(docs: DataFrame, span: int = 200, most: int = 50_000) -> DataFrame:
    """Where the texts of ``docs`` hold strings of ``span`` bytes that start elsewhere too.

    Returns text_key (a hash of the text) and ``spans``, the overlapping parts
    (start, end) in bytes. Texts without repeats have no row. ``most`` is the
    number of different pieces that one suffix array takes.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("bytes"))
    found = anchors(texts, span)
    twice = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    # Kept apart from the join, which can then split a seed that many texts share.
    twice = stored(twice, "repeat-seeds")
    known = stored(found.join(twice, "seed"), "repeat-anchors")

    place = F.struct("text_key", "anchor", "before", "size")
    pieces = stored(known.groupBy("seed", "piece").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")), "repeat-piece-counts")
    whole = known.join(pieces.where("n > 1").select("seed", "piece"), ["seed", "piece"], "left_semi")
    start = F.col("anchor") - F.col("before")
    whole = whole.select("text_key", start.alias("start"), (start + F.col("size")).alias("end"))

    several = pieces.groupBy("seed").count().where("count > 1").select("seed")
    wanted = pieces.join(several, "seed", "left_semi").select("seed", "piece", "at.*")
    by_text = wanted.groupBy("text_key").agg(F.collect_list(F.struct("seed", "piece", "anchor", "before", "size")).alias("w"))
    cut = F.transform(
        "w",
        lambda x: F.struct(
            x["seed"].alias("seed"), x["piece"].alias("piece"), x["before"].alias("before"),
            (x["anchor"] - x["before"]).alias("start"),
            F.substring("bytes", (x["anchor"] - x["before"] + 1).cast("int"), x["size"]).alias("bytes"),
        ),
    )
    read = texts.join(by_text, "text_key").select("text_key", F.explode(cut).alias("x")).select("text_key", "x.*")
    # Copies of a text bring the same pieces; one of each is enough.
    one = read.groupBy("text_key", "start", "seed", "piece", "before").agg(F.first("bytes").alias("bytes"))
    one = one.select("text_key", "start", "before", "seed", "bytes", F.lit(0).alias("low"), F.lit(span - SEED).alias("high"))
    parts = whole.union(compare_pieces(one, span, most)).distinct()
    return parts.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _without(raw: bytes, spans) -> tuple[bytes, int]:
    """What is left of ``raw`` outside ``spans``, and how many runs were taken out."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, raw[at:]]), runs


def drop_repeats(docs: DataFrame, span: int = 200, most: int = 50_000) -> DataFrame:
    """Take every byte out of the texts of ``docs`` (doc_id, text) that a repeated string covers.

    Strings have ``span`` bytes of UTF-8 and may overlap, also with themselves;
    all occurrences go, the first included. Returns doc_id, n_bytes, n_removed,
    n_spans and ``kept`` (binary). NULL texts count as empty; texts shorter than
    ``span`` stay; repeated rows are copies of each other, so their long texts
    go. An empty table gives no rows.
    """

    @F.pandas_udf("struct<kept:binary,n_spans:long>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [_without(t, s) if s is not None else (t, 0) for t, s in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    spans = repeated_spans(docs, span, most)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text_or_empty().cast("binary").alias("bytes"))
    left = rows.join(spans, "text_key", "left").select("doc_id", "bytes", cut("bytes", "spans").alias("c"))
    size = lambda c: F.octet_length(c).cast("long")
    return left.select(
        "doc_id", size("bytes").alias("n_bytes"), (size("bytes") - size("c.kept")).alias("n_removed"), "c.n_spans", "c.kept"
    )


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    left = drop_repeats(corpus_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
