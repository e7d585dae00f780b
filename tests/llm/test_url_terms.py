"""URL vocabularies: hits against a plain search, and terms learned from labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pedalytics.llm import url_filter


def plain_hits(url: str | None, terms) -> int:
    text, found = (url or "").lower(), 0
    for term in set(terms):
        starts = [i for i in range(len(text)) if text.startswith(term, i)]
        found += any(not text[max(0, i - 1) : i].isalnum() and not text[i + len(term) : i + len(term) + 1].isalnum() for i in starts)
    return found


def test_hits_match_a_plain_search(spark):
    """URLs made up of terms, parts of terms and what may stand between them."""
    rng = random.Random(3)
    strict, soft = url_filter.STRICT_TERMS, url_filter.SOFT_TERMS
    assert not set(strict) & set(soft)
    parts = [*strict, *soft, "s", "9", "é", "news", "garden", *"-._/?#" * 30]
    urls = ["http://" + "".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(1500)] + [None, "", "FREE/Cash"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(pages, rules=()).collect():
        hits = plain_hits(urls[row.page_id], strict), plain_hits(urls[row.page_id], soft)
        assert (row.strict_terms, row.soft_terms) == hits
        assert row.verdict == ("block" if hits[0] or hits[1] > 1 else "allow")


def test_terms_learned_from_labels_judge_unseen_urls(spark):
    """Made-up URLs: one word is always bad, three are mostly bad, the others say nothing."""
    rng = random.Random(5)
    neutral = [f"word{i}" for i in range(40)]

    def url(bad: bool) -> str:
        words = rng.sample(neutral, 3)
        if bad:
            words += ["grift"] if rng.random() < 0.5 else rng.sample(["glitz", "bling", "vroom"], 2)
        elif rng.random() < 0.1:
            words.append(rng.choice(["glitz", "bling", "vroom"]))
        rng.shuffle(words)
        return f"https://{words[0]}.example/{'-'.join(words[1:])}"

    rows = [(i, url(i % 3 == 0), i % 3 == 0) for i in range(6000)]
    urls = spark.createDataFrame([*rows, (-1, None, True), (-2, "https://grift.example", None)], "page_id long, url string, blocked boolean")
    strict, soft = url_filter.learn_terms(urls.where("page_id < 3000"))
    assert strict == ("grift",) and set(soft) == {"glitz", "bling", "vroom"}
    unseen = urls.where("page_id >= 3000")
    judged = url_filter.judge_urls(unseen, (), strict, soft).join(unseen.select("page_id", "blocked"), "page_id")
    assert judged.where((F.col("verdict") == "block") != F.col("blocked")).isEmpty()
    none = url_filter.learn_terms(urls.limit(0))
    assert none == ((), ()) and url_filter.judge_urls(unseen, (), *none).where("verdict = 'block'").isEmpty()
