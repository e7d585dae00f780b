"""URL filtering by host and path rules and a weighted vocabulary.

Rules name a host suffix and a path prefix; the longest one that fits decides.
Other URLs are judged by their words: one Aho-Corasick pass over the URL finds
all vocabulary terms, and a hit counts only where no letter or digit touches
it. One strict term, or several different soft ones, reject the URL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table

#: Terms that reject a URL on their own: sexual content, gambling, medicine without prescription, fraud and piracy.
STRICT_TERMS = tuple("""
    adult bdsm bukkake camgirl camgirls camsex cumshot deepthroat erotic erotica escort escorts fetish gangbang
    hardcore hentai hookup hookups horny livesex milf milfs naked nude nudes nudity onlyfans orgy porn porno pornography
    pornstar sex sexcam sexchat sexy shemale stripper strippers striptease swingers xxx
    baccarat betting bets blackjack bookmaker bookmakers casino casinos gambling jackpot poker roulette slots
    sportsbook
    ambien cialis kamagra levitra oxycontin pills tramadol valium viagra xanax
    carding counterfeit fullz keygen keylogger malware phishing scam spam spammer warez
""".split())
#: Terms that are common in honest URLs too; several different ones reject.
SOFT_TERMS = tuple("""
    ads affiliate affiliates babes backlinks bet bonus cams cash cheap cheat cheats clickbait coupon coupons crack
    cracked dating deal deals diet discount download earn fast free girls hack hot instant investment loan loans lottery
    lucky miracle money nulled offer offers opt-in payday pharmacy popup prize promo promos proxy rich singles spins
    sponsored sweepstakes teen teens torrent torrents track tracker tracking unlock weightloss win winner winners
""".split())
#: (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, from its slash up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        out = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def vocabulary_hits(strict: tuple[str, ...], soft: tuple[str, ...]):
    """A column function counting a URL's distinct strict and soft terms."""

    @F.pandas_udf("struct<strict_terms:int,soft_terms:int>")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        terms = ahocorasick.Automaton()
        for kind, words in enumerate((strict, soft)):
            for word in words:
                terms.add_word(word, (kind, word))
        if strict or soft:
            terms.make_automaton()

        def count(url: str | None) -> tuple[int, int]:
            text, found = (url or "").lower(), (set(), set())
            for end, (kind, word) in terms.iter(text) if len(terms) else ():
                start = end - len(word) + 1
                if not text[max(0, start - 1) : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                    found[kind].add(word)
            return len(found[0]), len(found[1])

        for batch in urls:
            yield pd.DataFrame([count(u) for u in batch], columns=["strict_terms", "soft_terms"])

    return hits


def learn_terms(
    urls: DataFrame, certain: float = 0.9, likely: float = 0.5, most: int = 50_000
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Strict and soft terms from labelled ``urls`` (url, blocked), for ``judge_urls``.

    A term's weight is the share of blocked URLs among those that hold it, at the
    lower end of its 95% interval, so rare terms weigh little. From ``certain`` on a
    term is strict, from ``likely`` on soft. Terms are runs of letters and digits in lower
    case with a letter in them; a URL counts once however often it holds one, and each
    repeated row counts. NULL URLs and labels are left out. Every task holds the
    vocabulary, so only the ``most`` heaviest terms are returned, ties by term.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(r"[\p{L}\p{N}]*\p{L}[\p{L}\p{N}]*"), 0))
    counts = urls.where("url IS NOT NULL AND blocked IS NOT NULL").select(F.explode(words).alias("term"), "blocked")
    n, share, z = F.col("n"), F.col("share"), 1.96
    low = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    weighed = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("blocked").cast("int")).alias("share"))
    found = weighed.select("term", low.alias("weight")).where(F.col("weight") >= likely).orderBy(F.desc("weight"), "term").limit(most).collect()
    return tuple(r.term for r in found if r.weight >= certain), tuple(r.term for r in found if r.weight < certain)


def judge_urls(
    pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_limit: int = 2
) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict (allow or block), strict_terms
    and soft_terms. A NULL URL or one without ``://`` has an empty host and
    path, so no rule fits it and its words decide; a URL without words is
    allowed. Repeated rows are judged alike, other columns are ignored, and an
    empty table gives no rows. ``strict`` and ``soft`` can come from ``learn_terms``.
    """
    seen = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        vocabulary_hits(tuple(strict), tuple(soft))("url").alias("hits"),
    ).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    bad = (F.col("hits.strict_terms") >= 1) | (F.col("hits.soft_terms") >= soft_limit)
    by_words = F.when(bad, "block").otherwise("allow")
    return seen.select(
        "page_id", "host", "path", "match.rule",
        F.coalesce("match.verdict", by_words).alias("verdict"), "hits.strict_terms", "hits.soft_terms",
    )


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(corpus_table(spark, root, "pages"))
