"""Secret scans: patterns against a search at every place, models on strings and identifiers that they haven't seen.

All credentials here are invented; none of them opens anything.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pandas as pd
import pytest

from pedalytics.llm import secrets
from tests.llm.rows import documents, odd_texts, sentence

UNSEEN = "salary sleep brick bright yellow journey bicycle explain umbrella wizard coffee butterfly mechanism frequency".split()


def key(rng: random.Random, alphabet: str, length: int = 20) -> str:
    return "".join(rng.choice(alphabet) for _ in range(length))


def by_hand(text: str) -> list[tuple[int, int, str, int]]:
    """Each pattern tried at every place, leftmost first."""
    name = "password|passwd|secret|token|api_key|apikey"
    value = "[A-Za-z0-9+/_.=-]"
    found = []
    for rank, (kind, pattern, fits) in enumerate([
        ("assign", f"(?i:{name})[\"']? *[:=] *[\"']?({value}+)", lambda m: len(m[1]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]):
        at, compiled = 0, re.compile(pattern, re.ASCII)
        while at < len(text):
            m = compiled.match(text, at)
            if m and fits(m):
                found.append((at, rank, kind, m.end()))
            at = m.end() if m else at + 1
    return sorted(found)


def planted(rng: random.Random) -> str:
    pieces = ["password = ", "TOKEN:'", "api_key=", "AKIA", "secret secret= ", "tokentoken=", " ", "\n", "é", key(rng, "0123456789abcdef", 30), key(rng, "ABCXYZ019", 17),
              key(rng, "abcdef", 23), "x.y/z-", "passwd:\"short", sentence(rng, 3)]
    return "".join(rng.choice(pieces) for _ in range(rng.randrange(40)))


def test_pattern_matches_equal_a_search_at_every_place(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, planted(rng)) for i in range(300)] + [(1000 + i, t) for i, (_, t) in enumerate(odd_texts()) if t is None or len(t) < 5000]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in secrets.find_secrets(spark, str(tmp_path)).collect()}
    for doc, text in rows:
        base = by_hand(text or "")
        spelled = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        kinds = [kind for _, _, kind, _ in base]
        r = found[doc]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(kinds.count(k) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(spelled).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == spelled


@pytest.mark.parametrize("alphabet", [*secrets.KEY_ALPHABETS, "abcdefghijklmnopqrstuvwxyz"])
def test_unseen_keys_are_found_however_many_there_are(alphabet):
    rng = random.Random(alphabet)
    keys = [key(rng, alphabet) for _ in range(2000)]
    text = " ".join([*keys, *(sentence(rng, 5) for _ in range(50))])
    words = secrets.pair_counts(b"\n".join(secrets.WORD.findall(text.encode())) + b"\n")
    assert secrets.look_random(keys, secrets.train_markov(words), 1.0).mean() > 0.9


def test_ordinary_identifiers_are_left_alone():
    rng = random.Random(6)
    ratios = secrets.train_markov(secrets.pair_counts(sentence(rng, 5000).encode()))
    spellings = ["_".join, "-".join, "/".join, lambda w: w[0] + "".join(map(str.title, w[1:])), lambda w: "".join(map(str.title, w)), lambda w: "_".join(w).upper()]
    names = [rng.choice(spellings)([rng.choice(UNSEEN) for _ in range(3)]) for _ in range(4000)]
    names = [n for n in names if len(n) >= secrets.LONG]
    assert secrets.look_random(names, ratios, 1.0).mean() < 0.01


def test_parts_outside_matches():
    assert list(secrets.outside(iter([(0, 10), (12, 20), (30, 40)]), [(2, 0, "a", 4), (3, 1, "b", 6), (8, 0, "a", 14), (18, 0, "a", 35)])) == [
        (0, 2), (6, 8), (14, 18), (35, 40),
    ]
    assert list(secrets.outside(iter([(0, 3), (5, 6)]), [])) == [(0, 3), (5, 6)]


def test_time_grows_with_the_length_alone():
    search = secrets.text_searcher(secrets.train_markov(secrets.pair_counts(b"\n\n")), 1.0)
    start = time.perf_counter()
    base, found = search(pd.Series([" ".join(f"password=abcdef{i} k{'xq9Z' * 5}{i}" for i in range(100_000))]))[0]
    assert len(base) == 100_000 and len(found) >= 100_000 and time.perf_counter() - start < 20
