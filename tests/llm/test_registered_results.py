"""Results over whole tables, as the queries return them, against brute force."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from pedalytics.llm import neighbours, repeats, simhash
from pedalytics.llm.tables import corpus_table
from tests.conftest import data_root
from tests.llm.test_repeats_and_copies import plain_fingerprint, without_repeats


def test_what_is_left_without_repeats(spark, tiny):
    rows = corpus_table(spark, tiny, "documents").select("doc_id", "text").collect()
    want = without_repeats([(r.text or "").encode() for r in rows], 200)
    expected = sorted((r.doc_id, removed, runs, sha256(left).hexdigest()) for r, (removed, runs, left) in zip(rows, want))
    found = repeats.remove_repeats(spark, tiny).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == expected


def test_fingerprints_as_text(spark, tiny):
    texts = {r.doc_id: r.text for r in corpus_table(spark, tiny, "documents").select("doc_id", "text").collect()}
    found = simhash.find_near_copies(spark, tiny).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{plain_fingerprint(t):016x}" for i, t in texts.items()}


def test_nearest_vectors_are_nearly_all_found(spark):
    root = f"{data_root()}/sf0.1"
    rows = corpus_table(spark, root, "embeddings").where(neighbours.usable(F.col("embedding"))).select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    want = set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = np.where(ids == ids[i], -2, vectors @ vectors[i])
        want |= {(int(ids[i]), int(ids[j])) for j in np.lexsort((ids, -scores))[:5]}
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_embeddings(spark, root).collect()}
    assert len(found) == len(want) and len(found & want) >= 0.95 * len(want), len(found & want) / len(want)
