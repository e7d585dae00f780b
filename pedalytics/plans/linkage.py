"""Linking two lists of customers that share no key.

Pairs are formed where records agree on something that few people share: an
e-mail address, a name with a birth date, or both names with several details. Each
column of a pair then agrees, differs or is unknown. How much that counts is
learned: how often columns agree by chance comes from random pairs, how often they
agree for one person from the pairs themselves, by expectation maximisation. A
record has one match at most, so its candidates share its probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions import collapse_spaces, normalize_email, parse_income, parse_mdy
from pedalytics.session import new_run_folder

PLAIN = ["Prefix", "MaritalStatus", "Gender", "EducationLevel", "Occupation", "HomeOwner", "TotalChildren"]
COMPARED = ["names", "birth", "email", "income", *PLAIN]
Weights = dict[str, dict[int, float]]


def _details(people: DataFrame, key: str) -> DataFrame:
    """``key`` and ``d``, the cleaned details of each person; empty names are NULL."""
    name = lambda c: F.nullif(F.lower(F.upper(collapse_spaces(c))), F.lit(""))
    return people.select(key, F.struct(
        name("FirstName").alias("first"), name("LastName").alias("last"), parse_mdy("BirthDate").alias("birth"),
        normalize_email().alias("email"), parse_income("AnnualIncome").alias("income"), *PLAIN,
    ).alias("d"))


def _blocks(d: Column) -> Column:
    """What a record must share one of with its match; parts with a NULL are left out."""
    first, last, birth = d["first"], d["last"], d["birth"].cast("string")
    both = F.concat_ws("\n", F.sort_array(F.array(first, last)), *(d[c] for c in ("Gender", "EducationLevel", "Occupation", "HomeOwner")))
    keys = F.array(
        F.concat(F.lit("@"), d["email"]), F.concat(birth, F.lit("\n"), first), F.concat(birth, F.lit("\n"), last),
        F.when(first.isNotNull() & last.isNotNull(), both),
    )
    return F.array_distinct(F.array_compact(keys))


def _compared(a: Column, b: Column) -> list[Column]:
    """A level of agreement for each of ``COMPARED``, NULL where either side is unknown."""
    close = lambda x, y: F.coalesce(F.levenshtein(x, y, 2) >= 0, F.lit(False))
    same = lambda x, y: F.coalesce(x == y, F.lit(False))
    f, l, g, m = a["first"], a["last"], b["first"], b["last"]
    names = (
        F.when(F.coalesce(f, l).isNull() | F.coalesce(g, m).isNull(), None)
        .when(same(f, g) & same(l, m), 4)
        .when(same(f, m) & same(l, g), 3)
        .when(same(f, g) & close(l, m) | same(l, m) & close(f, g), 2)
        .when(same(f, g) | same(l, m) | same(f, m) | same(l, g), 1)
        .otherwise(0)
    )
    return [names.alias("names"), *((a[c] == b[c]).cast("int").alias(c) for c in COMPARED[1:])]


def _shares(pairs: DataFrame, weight: Column, pull: float) -> Weights:
    """Per column, the share of each level among ``pairs`` by ``weight``, with ``pull`` added to every level."""
    levels = F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("level")) for c in COMPARED)))
    rows = pairs.select(weight.alias("weight"), levels).where("level IS NOT NULL").groupBy("name", "level").agg(F.sum("weight").alias("n")).collect()
    counts = {c: dict.fromkeys(range(5 if c == "names" else 2), pull) for c in COMPARED}
    for r in rows:
        counts[r.name][r.level] += r.n
    return {c: {level: n / sum(found.values()) for level, n in found.items()} for c, found in counts.items()}


def _times_likelier(match: Weights, chance: Weights) -> Column:
    """How many times likelier a pair's agreement is for one person than by chance."""
    each = (
        reduce(lambda out, level: out.when(F.col(c) == level, match[c][level] / chance[c][level]), match[c], F.when(F.lit(False), 1.0)).otherwise(1.0)
        for c in COMPARED
    )
    return reduce(lambda x, y: x * y, each)


def random_pairs(left: DataFrame, right: DataFrame, known: int) -> DataFrame:
    """Each record of ``left`` with about eight of the ``known`` customers of ``right``, whoever they are.

    Merged, as are all joins here: a list takes many times its file's size in
    memory, so one that looks small enough to broadcast may not be.
    """
    place = lambda *key: F.pmod(F.xxhash64(*key), F.lit(max(known, 1)))
    drawn = left.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(8)))).withColumn("place", place("record_key", "turn"))
    return drawn.join(right.withColumn("place", place("CustomerKey")).hint("merge"), "place")


def likely_pairs(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """Records and customers that share a block of at most ``most`` customers, once for each such block."""
    blocks = right.withColumn("block", F.explode(_blocks(F.col("b"))))
    usual = blocks.groupBy("block").count().where(F.col("count") <= most).select("block")
    asked = left.withColumn("block", F.explode(_blocks(F.col("a"))))
    return asked.join(usual.hint("merge"), "block").join(blocks.hint("merge"), "block")


def link_customers(records: DataFrame, customers: DataFrame, turns: int = 8, most: int = 100, likely: float = 0.5) -> DataFrame:
    """The most probable customer for every row of ``records``.

    ``records`` has a unique record_key and ``customers`` a unique CustomerKey; neither
    is compared. All other columns are those of the raw customer table. Returns
    record_key, matched_key and probability, both NULL where no customer has a
    probability of ``likely``. What more than ``most`` customers share, such as a
    placeholder address, doesn't form pairs. Equally probable customers go by key.
    """
    spark = records.sparkSession
    out = new_run_folder(spark, "customer-links")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    left = _details(records, "record_key").withColumnRenamed("d", "a")
    right = _details(customers, "CustomerKey").withColumnRenamed("d", "b")
    known = customers.count()
    chance = _shares(random_pairs(left, right, known).select(_compared(F.col("a"), F.col("b"))), F.lit(1.0), 0.5)

    pairs = stored(likely_pairs(left, right, most).select("record_key", "CustomerKey", *_compared(F.col("a"), F.col("b"))).distinct(), "pairs")

    match = {c: {level: 0.9 if level == top else 0.1 / top for level in range(top + 1)} for c in COMPARED for top in [max(chance[c])]}
    match["names"] = {0: 0.02, 1: 0.08, 2: 0.2, 3: 0.2, 4: 0.5}
    matched, total = 0.5, max(records.count(), 1)
    for turn in range(turns + 1):
        nobody = max(known, 1) * (1 - matched) / matched
        scored = pairs.withColumn("_times", _times_likelier(match, chance))
        of_all = F.sum("_times").over(Window.partitionBy("record_key")) + nobody
        scored = scored.withColumn("probability", F.col("_times") / of_all)
        if turn < turns:
            match = _shares(scored, F.col("probability"), 0.5)
            found = scored.agg(F.sum("probability")).first()[0] or 0.0
            matched = min(max(found / total, 0.01), 0.99)
    best = scored.groupBy("record_key").agg(F.max(F.struct("probability", (-F.col("CustomerKey")).alias("_key"))).alias("best"))
    best = best.where(F.col("best.probability") >= likely).select("record_key", (-F.col("best._key")).alias("matched_key"), "best.probability")
    return records.select("record_key").join(best.hint("merge"), "record_key", "left")
