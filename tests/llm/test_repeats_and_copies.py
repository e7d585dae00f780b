"""Repeated strings and near copies against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pedalytics.llm import repeats, simhash
from pedalytics.llm.components import components
from tests.llm.rows import documents, odd_texts


def without_repeats(texts: list[bytes], span: int) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - span + 1):
            if seen[t[i : i + span]] > 1:
                gone[i : i + span] = b"\1" * span
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        out.append((sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("most", [50_000, 2])
def test_repeats_match_brute_force(spark, most):
    """With room for two pieces in a suffix array, shared seeds must be divided."""
    rows = [r for r in odd_texts() if len(r[1] or "") < 50_000]
    want = without_repeats([(t or "").encode() for _, t in rows], 200)
    got = repeats.drop_repeats(documents(spark, rows), most=most).collect()
    assert sorted(((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=lambda x: (str(x[0]), x[1:])) == sorted(
        ((i, *w) for (i, _), w in zip(rows, want)), key=lambda x: (str(x[0]), x[1:])
    )
    assert any(0 < w[0] < len(t or "") for (_, t), w in zip(rows, want)), "no text was cut in part"


def test_anchors_of_long_texts_cover_every_string():
    text = np.random.default_rng(1).integers(0, 4, 1_200_000, dtype="u1")
    at = []
    for anchor, before, size, _, _ in repeats.find_anchors(text, repeats.Rolling.make(), 200):
        at += [x for a, b, s in zip(anchor, before, size) for x in range(a - b, a - b + s - 199)]
    assert set(at) == set(range(len(text) - 199))


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark):
    rows = odd_texts()
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, p, least[g]) for (i, _), p, g in zip(rows, prints, group))
    got = simhash.group_near_copies(documents(spark)).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == want
    kept = simhash.drop_near_copies(documents(spark))
    assert kept.count() == len(set(group)) and kept.columns == documents(spark, []).columns


@pytest.mark.parametrize("shard_rows, extra", [(10, None), (10_000, None), (10, 1), (3, 2)])
def test_links_within_three_bits_are_complete(spark, shard_rows, extra):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 60)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(62, 2, replace=False)) for c in centres for _ in range(12)]
    points = sorted(set(near) | set(map(int, rng.integers(0, 1 << 62, 500))))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in points], "fp long"), 3, shard_rows, extra=extra)
    root = {r.node: r.root for r in components(links).collect()}
    for i, a in enumerate(points):
        for b in points[:i]:
            assert (a ^ b).bit_count() > 3 or root.get(a, a) == root.get(b, b)
    assert len({root.get(p, p) for p in points}) > 500


def test_shards_stay_small_as_fingerprints_grow_in_number(spark):
    """With few rows wanted to a shard, 300,000 stand for many more."""
    assert [simhash.blocks_beyond(10**n, 3, 2000) for n in (6, 8, 9, 12, 15)] == [0, 0, 1, 2, 4]
    extra = simhash.blocks_beyond(300_000, 3, 1)
    prints = spark.range(300_000).select(F.xxhash64("id").alias("fp"))
    largest = {}
    for more in (0, extra):
        at = F.explode(simhash.shards(F.col("fp"), simhash.shared_bits(3, more), 8 * (more + 1))).alias("at")
        largest[more] = prints.select(at).groupBy("at").count().agg(F.max("count")).first()[0]
    assert extra == 1 and largest[1] * 4 < largest[0] < 2000


def test_a_shard_of_many_close_fingerprints_is_compared_in_blocks(spark):
    prints = spark.createDataFrame([((5 << 40) + i,) for i in range(1024)], "fp long")
    one = prints.selectExpr("fp", "0 AS tree", "0L AS shard")
    sizes = [r["count"] for r in simhash.block_pairs(one, 100).groupBy("tree", "shard", "first", "second").count().collect()]
    assert len(sizes) == 66 and max(sizes) < 300
    roots = components(simhash.near_links(prints, 1, most=100)).collect()
    assert len(roots) == 1024 - 1 + any(r.node == 5 << 40 for r in roots) and {r.root for r in roots} == {5 << 40}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5000, 5000)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert all(found[i] == 0 for i in range(1, 301)) and found[1001] == 1000 and len(found) == 301


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert repeats.drop_repeats(empty).count() == 0
    assert simhash.group_near_copies(empty).count() == 0
    assert simhash.drop_near_copies(empty).count() == 0
