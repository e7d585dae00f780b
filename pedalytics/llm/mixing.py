"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order. A document's
virtual finish time is the number of words its source has sent up to its end,
divided by the source's target. All documents are sorted by finish time, which
keeps the sources in their target proportions at every point of the mix, and the
mix ends where its words reach the budget. The document that a source is sending
when its target is met queues in small packets, so that one long document can't
keep a source far from its target. A source whose target exceeds its size starts
over, up to a number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import WORD, corpus_table, stored, text_or_empty
from pedalytics.operators.running import total_before


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight`` 1, 2, ... ``cycle``, 1, ... to sources in code point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def source_targets(sources: DataFrame, passes: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight; one row per source).

    The sum of all sizes is shared by weight. No source gets more than
    ``passes`` times its size; what it can't use goes to the others by weight.
    Sources fill up in order of size over weight, so the level at which the
    rest share what is left follows from running sums over that order.
    """
    cap = F.col("source_size") * F.lit(float(passes))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumns({"_level": left / sharing, "_fills_at": cap / F.col("weight")})
    open_level = F.min(F.when(F.col("_fills_at") > F.col("_level"), F.struct("_fills_at", "_level")))
    return (
        levels.withColumn("_open", open_level.over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least(cap, F.col("weight") * F.col("_open")), cap))
        .drop("_level", "_fills_at", "_open")
    )


def fair_queue(sized: DataFrame, targets: DataFrame, passes: int = 3, seed: int = 17) -> DataFrame:
    """Queue ``sized`` (doc_id, source, size) up to each source's target.

    Returns one row per input row with source_size, target, ``finish`` (virtual
    finish time in the first pass) and ``taken``, the words taken over all
    passes. The budget is the number of all words. A source meets its target
    but for a thousandth of one document; that document is taken in part.
    Documents without words have nothing to take. A running total over a
    source is the total of the hash buckets before plus one inside the bucket,
    so no task orders a whole source.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = sized.withColumns({"_order": order, "_bucket": F.shiftrightunsigned(order, 54)})
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "_bucket")
        .agg(F.sum("size").alias("_sum"))
        .select("source", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = (
        Window.partitionBy("source", "_bucket")
        .orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    where = starts.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    where = where.select(
        F.struct("source", "_bucket").alias("_at"), "_start", "source_size", "target"
    )
    queued = (
        rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .withColumn("_here", F.struct("source", "_bucket"))
        .join(where, F.col("_here").eqNullSafe(F.col("_at")))
        .withColumn("_begin", F.col("_start") + F.col("_inside"))
    )
    queued = stored(queued.select("doc_id", "source", "size", "source_size", "target", "_begin"), "mix-queues")

    def packets(turn: int) -> Column:
        """What a pass sends of the document, as finish times and words: all at once, or up to 1000 packets at the target."""
        begin = F.col("_begin") + F.col("source_size") * turn
        cut = (begin < F.col("target")) & (begin + F.col("size") > F.col("target"))
        count = F.when(cut, F.least("size", F.lit(1000))).otherwise(F.lit(1)).cast("long")
        sent = lambda k: F.floor(F.col("size") * k / count)
        packet = lambda k: F.struct(((begin + sent(k)) / F.col("target")).alias("finish"), "source", (sent(k) - sent(k - 1)).alias("size"))
        return F.transform(F.sequence(F.lit(1).cast("long"), count), packet)

    sending = queued.where("size > 0").select(F.inline(F.concat(*map(packets, range(passes)))))
    end, room = budget_end(sending, targets.agg(F.sum("source_size")).first()[0] or 0)
    words = lambda p: F.when(F.struct(p["finish"], p["source"]) < end, p["size"]).when(F.struct(p["finish"], p["source"]) == end, room).otherwise(0)
    taken = F.aggregate(F.concat(*map(packets, range(passes))), F.lit(0).cast("long"), lambda total, p: total + words(p))
    finish = F.when(F.col("target") > 0, (F.col("_begin") + F.col("size")) / F.col("target"))
    return queued.select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(finish, F.lit(0.0)).alias("finish"), F.when(F.col("size") > 0, taken).otherwise(0).alias("taken"),
    )


def budget_end(servings: DataFrame, budget: int) -> tuple[Column, Column]:
    """The place in the mix, as finish time and source, that reaches ``budget``, and the words that it may still give.

    ``servings`` (source, size, finish) holds everything that could be sent in all passes.
    They are range-sorted by finish time, and running totals per range find the place.
    """
    placed = total_before(servings, [], [F.col("finish").asc(), F.col("source").asc_nulls_first()], "size", "before")
    last = placed.where((F.col("before") < budget) & (F.col("before") + F.col("size") >= budget)).first()
    finish, source, room = (last.finish, last.source, budget - last.before) if last else (-1.0, None, 0)
    source = F.lit(source).cast(servings.schema["source"].dataType)
    return F.struct(F.lit(finish).alias("finish"), source.alias("source")), F.lit(room)


def mix_sources(docs: DataFrame, passes: int = 3, seed: int = 17) -> DataFrame:
    """Mix ``docs`` (doc_id, source, text) with cycling source weights, in serving order.

    A NULL text has no words; rows without a source form a source of their own;
    an empty table gives no rows. Repeated rows queue separately.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    sized = stored(docs.select("doc_id", "source", size), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycling_weights(sources), passes)
    return fair_queue(sized, targets, passes, seed).orderBy("finish", "doc_id")


def mixed_rows(docs: DataFrame, passes: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, source, text and any others) as the mix serves them.

    A row comes once for each pass that takes it, whole, in the order of
    virtual finish times; rows that the mix doesn't reach are left out. Texts
    without words take up no budget and stay.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    queued = mix_sources(docs.select(key.alias("doc_id"), "source", "text"), passes, seed)
    # Repeated rows agree in id and text and share the place of the first.
    places = queued.groupBy(F.col("doc_id").alias("_key")).agg(F.min_by(F.struct("*"), "finish").alias("_at"))
    times = F.when(F.col("_at.size") > 0, F.ceil(F.col("_at.taken") / F.col("_at.size"))).otherwise(1)
    turns = F.filter(F.sequence(F.lit(0), F.lit(passes - 1)), lambda turn: turn < times)
    lap = F.coalesce(F.try_divide(F.col("_at.source_size"), F.col("_at.target")), F.lit(0.0))
    served = (
        docs.select(key.alias("_own"), F.struct(*docs.columns).alias("_row"))
        .join(places, F.col("_own").eqNullSafe(F.col("_key")))
        .select("_row", F.explode(turns).alias("_turn"), (F.col("_at.finish") + F.col("_turn") * lap).alias("_finish"))
    )
    return served.orderBy("_finish", "_turn").select("_row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: how many words of each it takes."""
    mixed = mix_sources(corpus_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish")
