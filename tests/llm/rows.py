"""Small made-up documents with the odd cases every operator has to handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def odd_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    plain = [sentence(rng, 90) for _ in range(12)]
    shared = sentence(rng, 60)
    texts = [*plain, plain[0], plain[1], plain[1].replace("a", "á", 3), None, "", " \n\t ", "one", "Ünïcode ▁ 漢字 \U0001f600"]
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, k)}" for k in (0, 5, 30)]
    texts += [f"{sentence(rng, 9)}\n" * 30, "x" * 900, sentence(rng, 30_000)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, rows[3], rows[3], (None, plain[5]), (None, None), (4, "another text under a known id")]


def documents(spark: SparkSession, rows=None) -> DataFrame:
    """``rows`` of (doc_id, text), with extra columns whose names the operators use too."""
    rows = odd_texts() if rows is None else rows
    full = [(i, t, [None, "en", "fr"][k % 3], [None, "b", "a", "hot", "hot"][k % 5], 7, 0.5, "x") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)
