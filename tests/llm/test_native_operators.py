"""Sharding, mixing and quality rules: laws and brute force."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pedalytics.llm import mixing, quality_rules, sharding
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_have_gapless_slots_and_grow_only_into_the_new_shard(spark):
    rows = [(i, f"text {i}") for i in range(4000)] + odd_texts()
    tree = sharding.even_tree(40)
    placed = sharding.assign_shards(documents(spark, rows), tree, sharding.with_new_region(tree)).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 50 < sum(r.grown_shard == 40 for r in placed) < 150 and max(map(len, slots.values())) < 170
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == want


def test_reweighting_a_rack_moves_rows_only_through_its_region(spark):
    tree = sharding.even_tree(40)
    heavy = [x._replace(weight=3.0) if x.shard == 7 else x for x in tree]
    ids = spark.range(5000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavy).alias("b"))
    moved = [(r.a, r.b) for r in ids.where("a <> b").collect()]
    assert moved and all(b // 10 == 0 for _, b in moved)


def shared_targets(sizes: list[int], weights: list[int], passes: int) -> list[float]:
    target, total = [0.0] * len(sizes), float(sum(sizes))
    open_ = set(range(len(sizes)))
    while open_:
        left = total - sum(passes * s for i, s in enumerate(sizes) if i not in open_)
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share > passes * sizes[i]}
        if not full:
            for i in open_:
                target[i] = weights[i] * share
            break
        open_ -= full
    return [passes * s if i not in open_ else t for i, (s, t) in enumerate(zip(sizes, target))]


def test_mix_reaches_the_targets(spark):
    docs = documents(spark, odd_texts())
    rows = docs.collect()
    size = Counter()
    for r in rows:
        size[r.source] += len(WORD.findall(r.text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    want = dict(zip(order, shared_targets([size[s] for s in order], [k % 3 + 1 for k in range(len(order))], 3)))
    mixed = mixing.mix_sources(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"] and r.target == pytest.approx(want[r.source])
    # the budget is met to the word, each source's share to a thousandth of its longest document
    largest = {s: max(r["size"] for r in mixed if r.source == s) for s in want}
    assert len(mixed) == len(rows) and sum(taken.values()) == sum(size.values())
    assert all(abs(taken[s] - want[s]) <= 1 + largest[s] / 1000 for s in want)
    assert [r.finish for r in mixed] == sorted(r.finish for r in mixed)
    served = mixing.mixed_rows(docs)
    assert served.columns == docs.columns and max(Counter((r.doc_id, r.text) for r in served.distinct().collect()).values()) <= 3


def test_mix_equals_serving_one_document_after_the_other(spark):
    """Queues served by finish time until the budget is spent, as a loop over all servings."""
    rows = [(i, " ".join(["w"] * (i * 7 % 23))) for i in range(200)]
    mixed = mixing.mix_sources(documents(spark, rows)).collect()
    servings = []
    for r in mixed:
        begin = round(r.finish * r.target) - r["size"]
        for start in (begin + turn * r.source_size for turn in range(3) if r["size"]):
            at_target = start < r.target < start + r["size"]  # sent word by word
            ends = range(1, r["size"] + 1) if at_target else [r["size"]]
            servings += [((start + end) / r.target, r.source or "", r.doc_id, 1 if at_target else r["size"]) for end in ends]
    left, taken = sum(r["size"] for r in mixed), Counter()
    for _, _, doc, size in sorted(servings):
        taken[doc] += min(size, left)
        left -= min(size, left)
    assert {r.doc_id: r.taken for r in mixed} == {i: taken[i] for i, _ in rows}


def base_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, marked = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            marked |= set(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked)


def test_quality_counts_match_plain_python(spark):
    rows = [*odd_texts(), (90, "a b c d e f a b c d e f a"), (91, "a a a a a a a"), (92, "a b c d e"), (93, "#|x| <b>\n\n#|x| <b>\nq")]
    got = quality_rules.measure(documents(spark, rows)).collect()
    want = Counter((i, *base_counts(t)) for i, t in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100, 0.01), (3, 100, 0.05), (50, 100, 0.5), (150, 20_000, 0.01), (0, 0, 0.1)]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    for r in df.withColumn("tail", quality_rules.binomial_cdf(F.col("k"), F.col("n"), F.col("p"))).collect():
        log_choose = lambda i: math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1)
        exact = sum(math.exp(log_choose(i) + i * math.log(r.p) + (r.n - i) * math.log1p(-r.p)) for i in range(r.k + 1))
        assert r.tail == pytest.approx(exact, rel=1e-6)


def test_rules_need_enough_labels_to_reject(spark):
    """Made-up texts: plain words are good, words with symbols are bad."""
    import random

    rng = random.Random(3)
    texts = [(i, sentence(rng, 14).replace(" ", " ### " if i % 4 == 0 else " ")) for i in range(2400)]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    labels = [(i, int(i % 4 > 0)) for i, _ in texts] + [(None, 1), (10**9, 0), (5, None)]
    for share, rejects in ((2400, True), (200, False)):
        table = spark.createDataFrame([x for x in labels if (x[0] or 0) < share or (x[0] or 0) > 2400], "doc_id long, quality int")
        kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, table).collect()}
        assert all(k == (i % 4 > 0 or not rejects) for i, k in kept.items())


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert sharding.assign_shards(empty, sharding.even_tree(3)).count() == 0
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_rows(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.apply_quality_rules(empty, labels).count() == 0
    assert quality_rules.apply_quality_rules(documents(spark), labels).count() == len(odd_texts())
