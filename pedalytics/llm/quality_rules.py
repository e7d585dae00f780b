"""Quality rules whose cutoffs carry a statistical guarantee.

A rule rejects documents whose measure lies above a cutoff. Cutoffs come from
labelled documents: per stratum (language), rule and candidate cutoff, the
good documents that would be rejected are counted, and an exact binomial test
decides whether the true rate of false rejection is below the limit. The error
level is divided by the number of tests (Bonferroni), so with probability
``1 - error`` all chosen cutoffs keep the limit at once. A stratum with too few
labels gets no cutoff and rejects nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import WORD, corpus_table, let, stored, text_or_empty

#: Measures with their candidate cutoffs; a document above the cutoff is rejected.
CANDIDATES = {
    "symbol_rate": (0.02, 0.05, 0.1, 0.2, 0.35, 0.5),
    "capital_rate": (0.1, 0.2, 0.3, 0.45, 0.6, 0.8),
    "dup_line_rate": (0.1, 0.2, 0.3, 0.45, 0.6, 0.8),
    "repeat_rate": (0.02, 0.05, 0.08, 0.11, 0.14, 0.17),
}
WINDOW = 5


def words_in_repeated_windows(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more.

    Windows are compared by a 64-bit hash of their words. Sorted with their
    positions, equal windows are neighbours; each marks ``width`` words, less
    those that the next marked window covers.
    """

    def marked(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(s: Column) -> Column:
            twin = lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])
            at = F.transform(F.filter(s, lambda x, j: F.coalesce(twin(x, j), F.lit(False))), lambda x: x["i"])
            return let(
                F.sort_array(at),
                lambda p: F.aggregate(
                    F.transform(p, lambda x, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - x, F.lit(width)))),
                    F.lit(0),
                    lambda total, x: total + x,
                ),
            )

        return let(pairs, covered)

    def windows(hashes: Column) -> Column:
        one = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width), one)

    counted = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: let(
            windows(hashes),
            lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(marked(found)),
        ),
    )
    return F.when(F.size(words) > width, counted).otherwise(0).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, per row of ``docs`` (doc_id, lang, text)."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    dup_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    per_text = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            words_in_repeated_windows(w).alias("n_repeat_words"),
        ),
    )
    return docs.select(
        "doc_id",
        "lang",
        per_text.alias("w"),
        dup_lines.alias("lines"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    ).select(
        "doc_id", "lang", "w.*", "n_symbols", "n_capitals",
        F.col("lines.n").cast("long").alias("n_lines"), F.col("lines.dup").cast("long").alias("n_dup_lines"),
    )


def base_failed() -> Column:
    """Too short, or made of repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rates() -> dict[str, Column]:
    over = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbol_rate": over("n_symbols", "word_chars"),
        "capital_rate": over("n_capitals", "word_chars"),
        "dup_line_rate": over("n_dup_lines", "n_lines"),
        "repeat_rate": over("n_repeat_words", "n_words"),
    }


def binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms so that large n don't underflow."""
    first = n * F.log1p(-p)
    step = lambda state, i: F.struct(
        (state["term"] + F.log((n - i + 1) / i) + F.log(p) - F.log1p(-p)).alias("term"), state["total"].alias("total")
    )
    add = lambda s: F.struct(
        s["term"].alias("term"),
        (F.greatest(s["term"], s["total"]) + F.log1p(F.exp(-F.abs(s["term"] - s["total"])))).alias("total"),
    )
    counts = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    start = F.struct(first.alias("term"), first.alias("total"))
    return F.aggregate(counts, start, lambda s, i: let(step(s, i), add), lambda s: F.exp(s["total"]))


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.04, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff per rule, NULL where none is certified.

    ``labelled`` holds stratum, quality (1: good) and the rates. The limit is
    split evenly over the rules. Of the certified cutoffs, the one that tells
    bad from good documents best is taken, the laxest on ties.
    """
    limit = max_false_rejection / len(CANDIDATES)
    tests = reduce(
        lambda a, b: a + b,
        [[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), (F.col(r) > c).alias("hit")) for c in cs] for r, cs in CANDIDATES.items()],
    )
    hit = lambda quality: F.count_if(F.col("t.hit") & (F.col("quality") == quality))
    counts = (
        labelled.select("stratum", "quality", F.explode(F.array(*tests)).alias("t"))
        .groupBy("stratum", "t.rule", "t.cutoff")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), hit(1).alias("good_hit"), hit(0).alias("bad_hit"))
    )
    n_tests = F.count(F.lit(1)).over(Window.partitionBy())
    # More hits than the limit allows on average can't pass, so their sum isn't worked out.
    tail = F.when(F.col("good_hit") <= F.col("good") * limit, binomial_cdf(F.col("good_hit"), F.col("good"), F.lit(limit)))
    sound = counts.withColumn("level", error / n_tests).where(tail <= F.col("level")).where(F.col("bad_hit") > F.col("good_hit"))
    best = F.max_by("cutoff", F.struct(F.col("bad_hit") - F.col("good_hit"), F.col("cutoff")))
    return sound.groupBy("stratum").pivot("rule", list(CANDIDATES)).agg(best)


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, lang, text) with cutoffs learned from ``labels`` (doc_id, quality).

    Returns doc_id, the counts, base_failed and kept. A NULL or empty text has
    no words and fails the base rule. Rows without a language form a stratum.
    Labels without a document, or NULL, are ignored, and without labels only
    the base rule rejects. Repeated rows are judged alike.
    """
    measured = stored(measure(docs), "quality-measures").withColumn("base_failed", base_failed())
    measured = measured.withColumns(rates()).withColumn("stratum", F.coalesce("lang", F.lit("")))
    held_out = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    cutoffs = certified_cutoffs(measured.where(~F.col("base_failed")).join(held_out, "doc_id"))
    named = cutoffs.select("stratum", *[F.col(r).alias(f"{r}_cutoff") for r in CANDIDATES])
    over = [F.coalesce(F.col(r) > F.col(f"{r}_cutoff"), F.lit(False)) for r in CANDIDATES]
    rejected = reduce(lambda a, b: a | b, over)
    return measured.join(named, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every document and whether it is kept."""
    judged = apply_quality_rules(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
