"""Secret scanning with fixed patterns and character Markov models.

Patterns find secrets by their form. Other long tokens, and what a match leaves
of a token, are compared under models of character pairs: one for each alphabet
that random keys are drawn from, and one of ordinary identifiers. A token is a
secret if some random model explains it better by a margin.

The samples are labelled by how they come about. Random ones are drawn here.
Ordinary ones are identifiers put together from common words, and the words of
the corpus itself, which are shorter than anything the models judge; so keys in
the corpus, however many, never count as ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table

#: Kinds of fixed patterns, in the order that breaks ties, with the least length that counts.
PATTERNS = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: The models judge tokens of this length or more.
LONG = 16
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LONG},}}"
WORD = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{2,%d}+(?![A-Za-z0-9+/_=-])" % (LONG - 1))

#: Alphabets that keys are drawn from.
KEY_ALPHABETS = [
    "0123456789abcdef",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
]
#: Words that identifiers are made of.
IDENTIFIER_WORDS = """
access account action address array async auth balance batch block body boolean browser buffer build button cache callback
category change check class client column command config connection content context cookie count create customer data date
default delete device document download edit email encode engine error event execute export factory field file filter folder
format function generate global group handler header height history host image index input invoice item job join key label
language length level library limit link list local lock login map maximum memory menu message method module monitor name
network next notify null number object offset option order output package page parent path payment policy prefix previous
price process product profile project proxy public query quick random range read record region remote report request response
result retry role route rule save schedule schema screen script search secure select server service session setting size
socket source stack start state storage string system table target template text thread time title token type unique update
upload user utility valid value vector version video view warning window word write year zone
""".split()

BREAK = len(ALPHABET)
CODES = bytes(ALPHABET.find(chr(i)) if chr(i) in ALPHABET else BREAK for i in range(256))
SPAN = "struct<kind:string,start:int,end:int>"


def pair_counts(text: bytes) -> np.ndarray:
    """How often each character of ``ALPHABET`` follows each other; anything else breaks the chain."""
    codes = np.frombuffer(text.translate(CODES), np.uint8).astype(np.int32)
    return np.bincount(codes[:-1] * (BREAK + 1) + codes[1:], minlength=(BREAK + 1) ** 2)


def chances(counts: np.ndarray, smoothing: float = 0.5, backing: float = 5.0) -> np.ndarray:
    """The probability of each character after each other, by ``pair_counts``.

    Where a character was seen less than about ``backing`` times, how common the next one is on its own counts more.
    """
    pairs = counts.reshape(BREAK + 1, BREAK + 1)[:BREAK, :BREAK]
    single = pairs.sum(axis=0) + smoothing
    return (pairs + backing * single / single.sum()) / (pairs.sum(axis=1, keepdims=True) + backing)


def identifier_samples() -> str:
    """Identifiers of two or three common words in the usual spellings."""
    words, found = IDENTIFIER_WORDS, []
    for step in (7, 31, 64):
        for i, one in enumerate(words):
            two, three = words[(i + step) % len(words)], words[(i + 2 * step + 1) % len(words)]
            camel = one + two.title() + three.title()
            found += [f"{one}_{two}_{three}", f"{one}-{two}-{three}", f"{one}/{two}/{three}", camel, camel[0].upper() + camel[1:]]
            found += [f"{one}_{two}".upper(), f"{one}{two}{three}", f"{one}_{two}_{i % 100}", f"{one}{two.title()}{i % 10}", f"{one}={two}"]
            found += [f"20{i % 30:02}-{i % 12 + 1:02}-{i % 28 + 1:02}", str(7919 * (i + step) ** 2)]
    return "\n".join(found)


def count_words(docs: DataFrame) -> np.ndarray:
    """``pair_counts`` over the words of all texts that are too short to be judged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BREAK + 1) ** 2, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                if text.is_valid:
                    total += pair_counts(b"\n".join(WORD.findall(text.as_py())) + b"\n")
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["pair", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "pair int, n long")
    counts = np.zeros((BREAK + 1) ** 2)
    for r in found.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # one row per pair of characters
        counts[r.pair] = r.n
    return counts


def train_markov(words: np.ndarray, drawn: int = 200_000, seed: int = 5) -> np.ndarray:
    """Log-likelihood ratios of every pair of characters, one row for each random model.

    ``words`` are the ``pair_counts`` of ordinary words; they and the composed identifiers weigh the same.
    """
    ordinary = chances(pair_counts(identifier_samples().encode()))
    if words.sum():
        ordinary = (ordinary + chances(words)) / 2
    rng = np.random.default_rng(seed)
    ratios = np.zeros((len(KEY_ALPHABETS), BREAK + 1, BREAK + 1))
    for ratio, alphabet in zip(ratios, KEY_ALPHABETS):
        sample = "".join(rng.choice(list(alphabet), drawn))
        ratio[:BREAK, :BREAK] = np.log(chances(pair_counts(sample.encode())) / ordinary)
    return ratios.reshape(len(KEY_ALPHABETS), -1)


def look_random(tokens: list[str], ratios: np.ndarray, margin: float) -> np.ndarray:
    """Whether a random model explains each token better by ``margin`` per pair of characters.

    A short token needs as much evidence in all as the shortest long one.
    """
    if not tokens:
        return np.zeros(0, bool)
    lengths = np.array([len(t) for t in tokens])
    codes = np.frombuffer("\n".join([*tokens, ""]).encode().translate(CODES), np.uint8).astype(np.int32)
    evidence = ratios[:, codes * (BREAK + 1) + np.append(codes[1:], BREAK)]  # pairs with a break count nothing
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    return np.add.reduceat(evidence, starts, axis=1).max(axis=0) > margin * (np.maximum(lengths, LONG) - 1)


def outside(tokens: Iterator[tuple[int, int]], base: list[tuple]) -> Iterator[tuple[int, int]]:
    """The parts of ``tokens`` that no match in ``base`` covers; both are ordered by start and walked through once."""
    covered: list[list[int]] = []
    for start, _, _, end in base:
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    first = 0
    for start, end in tokens:
        while first < len(covered) and covered[first][1] <= start:
            first += 1
        while first < len(covered) and covered[first][0] < end:
            if covered[first][0] > start:
                yield start, covered[first][0]
            start = covered[first][1]
            if start >= end:
                break  # this match may reach into the next token
            first += 1
        if start < end:
            yield start, end


def text_searcher(ratios: np.ndarray, margin: float):
    """A function from texts to the pattern matches of each and all its secrets, as (start, rank, kind, end) in order."""
    patterns = [(rank, kind, re.compile(p), least) for rank, (kind, (p, least)) in enumerate(PATTERNS.items())]
    token = re.compile(TOKEN)

    def search(texts: pd.Series) -> list[tuple[list[tuple], list[tuple]]]:
        found, places, parts = [], [], []
        for i, text in enumerate(texts):
            text, base = text or "", []
            for rank, kind, pattern, least in patterns:
                base += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if len(m[1]) >= least]
            base.sort()
            for start, end in outside((m.span() for m in token.finditer(text)), base):
                places.append((i, start, end))
                parts.append(text[start:end])
            found.append((base, []))
        for (i, start, end), secret in zip(places, look_random(parts, ratios, margin)):
            if secret:
                found[i][1].append((start, len(patterns), "random", end))
        return [(base, sorted(base + added)) for base, added in found]

    return search


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, margin: float = 1.0) -> DataFrame:
    """Find the secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, ``base`` (pattern matches) and ``spans`` (those and the
    tokens or parts of tokens that the models add), both ordered by start, then
    kind; positions count code points, the end is exclusive. NULL and empty
    texts have no spans; repeated rows give equal rows; an empty table gives
    none. Texts are searched whole, in time that grows with their length alone.
    Other columns are ignored.
    """
    ratios = train_markov(count_words(docs))

    @F.pandas_udf(f"struct<base:array<{SPAN}>,spans:array<{SPAN}>>")
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = text_searcher(ratios, margin)
        named = lambda spans: [{"kind": kind, "start": start, "end": end} for start, _, kind, end in spans]
        for batch in texts:
            yield pd.DataFrame([(named(base), named(spans)) for base, spans in search(batch)], columns=["base", "spans"])

    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame, margin: float = 1.0, mask: str = "[secret]") -> DataFrame:
    """``docs`` (doc_id, text and any others) with every secret in ``text`` replaced by ``mask``.

    Overlapping secrets are replaced by one mask; other texts stay as they are.
    """
    ratios = train_markov(count_words(docs))

    def masked_text(text: str | None, spans: list[tuple]) -> str | None:
        out, at = [], 0
        for start, _, _, end in spans:
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = text_searcher(ratios, margin)
        for batch in texts:
            yield pd.Series([masked_text(t, spans) for t, (_, spans) in zip(batch, search(batch))], dtype=object)

    return docs.withColumn("text", masked("text"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, as counts and as text."""
    found = scan_secrets(corpus_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
