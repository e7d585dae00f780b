"""Ranked search by words, term at a time, with a limited number of accumulators.

Documents are searched where they lie: every task turns its documents into
posting lists, in blocks, and keeps the best of them for each item. An item's
terms are taken rarest first. Each adds to the scores of the documents that hold
it, and a document gets a score (an accumulator) when its first term comes up.
Once all terms still to come can't lift a new document to the k-th score so far,
no more accumulators are created; those that exist are still brought to their
exact score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalytics.llm.tables import corpus_table, stored

# In UTF-8 every byte of a character beyond ASCII is 0x80 or more, and bytes.lower() changes A-Z alone.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
NO_HITS = "item_id long, rank int, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return TERM.findall(text.lower()) if text else []


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, ``n`` (all terms) and how often each term of ``vocabulary`` occurs, for every document with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch["text"].cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms += found.keys()
                counts += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(count, POSTINGS).where("n > 0")


class Block:
    """Posting lists of some documents: per term, rows and what the term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        terms, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        rows = np.repeat(np.arange(len(batch)), sizes)
        longer = batch["m"].to_numpy()[rows]
        adds = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 8 * longer))
        order = np.argsort(terms, kind="stable")
        self.rows, self.adds = rows[order], adds[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, adds)

    def search(self, terms: np.ndarray, k: int, reached: int) -> list[tuple[int, int]]:
        """The best ``k`` (doc_id, score) for ``terms``, rarest first; ``reached`` is a score that ``k`` others have."""
        scores, exists = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), bool)
        to_come = self.most[terms][::-1].cumsum()[::-1]
        creating = True
        for term, rest in zip(terms, to_come):
            rows, adds = (x[self.starts[term] : self.starts[term + 1]] for x in (self.rows, self.adds))
            if creating:
                least = np.partition(scores, -k)[-k] if len(scores) >= k else 0
                creating = rest >= max(least, reached)  # a tie may still win by its id
            if creating:
                exists[rows] = True
            else:
                known = exists[rows]
                rows, adds = rows[known], adds[known]
            scores[rows] += adds
        least = np.partition(scores, -k)[-k] if len(scores) >= k else 0
        found = np.flatnonzero(scores >= max(least, reached, 1))
        best = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return list(zip(self.ids[best].tolist(), scores[best].tolist()))


def search_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents for each of ``items`` (id -> terms)."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    if not vocabulary:
        return docs.sparkSession.createDataFrame([], NO_HITS)
    counted = stored(count_terms(docs, vocabulary), "lexical-postings")
    documents, occurrences = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not documents:
        return docs.sparkSession.createDataFrame([], NO_HITS)
    held = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many rows as the items have terms
        held[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    rarest_first = {
        item: np.array(sorted((vocabulary[t] for t in terms if held[vocabulary[t]]), key=lambda t: (held[t], t)), np.int64)
        for item, terms in items.items()
    }

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in rarest_first}
        for batch in batches:
            if not len(batch):
                continue
            block = Block(batch, weights)
            for item, terms in rarest_first.items():
                reached = best[item][-1][1] if len(best[item]) == k else 0
                found = best[item] + block.search(terms, k, reached)
                best[item] = sorted(found, key=lambda hit: (-hit[1], hit[0]))[:k]
        hits = [(item, doc, score) for item, found in best.items() for doc, score in found]
        columns = list(zip(*hits)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    # Wide enough for the product of any two of these counts.
    length = F.expr(f"cast(10 + (cast(n AS decimal(18,0)) * {90 * documents}) div {occurrences} AS long)").alias("m")
    hits = counted.where("doc_id IS NOT NULL").select("doc_id", length, "terms", "counts").mapInArrow(search, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = 2_000) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each of ``items`` (item_id, text) best.

    Returns item_id, rank, doc_id and score, a sum over the item's different
    terms in whole numbers; equal scores go by doc_id. Only documents with a
    score above 0 count, so an item without terms, such as a NULL text, has no
    rows. Rows of ``items`` that share an id are searched together; one without
    an id is left out. Documents without an id count in the statistics but are
    never returned; repeated ones are found each. Texts are taken whole, however
    long. Other columns are ignored.

    Items are searched in blocks, so that their terms always fit a task.
    """
    wanted = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, math.ceil(wanted.count() / items_at_once))
    found = None
    for block in range(blocks):
        asked: dict[int, set[bytes]] = {}
        for r in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(r.item_id, set()).update(terms_of((r.text or "").encode()))
        part = search_block(docs, asked, k)
        found = part if found is None else found.unionByName(part)
    return found


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
