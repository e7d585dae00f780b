"""Latest row per business key, as an aggregation rather than a window.

The winner of each key is the maximum of a struct whose leading fields are
the ranking (for example load time, then quantity with NULL lowest) and whose
remaining fields are the row itself. The result is independent of the order rows
arrive in, which makes merging in one batch or many give the same table.

By default ``max`` is computed partially before the shuffle, so a key repeated a
million times still sends one row per task across the network. That sorts all
rows of a scan task in memory. Where keys seldom repeat it saves nothing, and
``together`` has the rows dealt out first and sorted in smaller parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[tuple[str, Column]],
    rank_by: list[str],
    columns: list[str],
    together: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``rank_by`` values.

    ``keys`` are (output name, expression) pairs; ``columns`` lists the
    output columns in order, where key names take the key expression's value.
    Ties on ``rank_by`` are broken by the remaining columns, so the pick is
    deterministic. NULL sorts lowest in every ranking field. Rows that agree on
    the key columns ``together`` end in one partition, so that grouping the result
    by these columns moves no rows. With ``partitions`` there are exactly so many,
    otherwise Spark joins small ones.
    """
    key_names = [k for k, _ in keys]
    rest = [c for c in columns if c not in key_names and c not in rank_by]
    packed = F.struct(*[F.col(c) for c in rank_by + rest])
    if together:
        keyed = df.withColumns(dict(keys)).repartition(*([partitions] if partitions else []), *together)
        grouped = keyed.groupBy(*key_names)
    else:
        grouped = df.groupBy(*[expr.alias(name) for name, expr in keys])
    winners = grouped.agg(F.max(packed).alias("_win"))
    return winners.select(*[F.col(c) if c in key_names else F.col(f"_win.{c}").alias(c) for c in columns])
