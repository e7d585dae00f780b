"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A text is cut where white space begins; merges never cross such a cut. Within
a part, an agenda holds all adjacent pairs that form a piece, best score first.
Each candidate that comes up is skipped with a small probability, decided by a
hash of the seed, the document's id, the part's place in the text and the
candidate's number. So a word is cut in many ways, from place to place, and each
can be made again. Whatever was merged, the pieces spell the text: characters
outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.llm.tables import corpus_table

_PART = re.compile(r" *[^ ]*")
_NEVER = 1 << 40
#: Characters outside the vocabulary are numbered from here on; ids are smaller.
_UNKNOWN = 1 << 21
_NONE = (1 << 22) - 1


class Vocabulary(NamedTuple):
    """Piece ids (spaces written as spaces), the order in which merges apply
    (lower first) and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    order: dict[str, int]
    bytes: list[int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a BPE model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        own = [i for i in range(model.get_piece_size()) if not special(i)]
        ids = {model.id_to_piece(i).replace("\u2581", " "): i for i in own}
        order = {p: round(-model.get_score(i)) for p, i in ids.items()}
        return cls(ids, order, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def default_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_keys(text_keys: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """What decides the skips of a part: a hash of the seed, its text's key and its place in the text."""
    own = _mixed(text_keys.astype("uint64") + np.uint64(seed))
    return _mixed(own + places.astype("uint64") * np.uint64(0x9E3779B97F4A7C15))


def _passed(keys: np.ndarray, draw: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates are taken before the next skip, if each is skipped with probability ``dropout``."""
    drawn = _mixed(keys + np.asarray(draw + 1, "uint64") * np.uint64(0xD1342543DE82EF95))
    chance = ((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
    return np.minimum(np.log(chance) / np.log1p(-dropout), 1 << 40).astype("int64")


def skipped_turns(key: int, length: int, dropout: float) -> list[int]:
    """The numbers of the candidates that a part of ``length`` characters skips."""
    if not dropout:
        return []
    most = 3 * length  # each merge brings at most two new candidates
    turns = np.cumsum(_passed(np.full(most, key, "uint64"), np.arange(most), dropout) + 1) - 1
    return turns[turns < most].tolist()


def encode_part(part: str, vocabulary: Vocabulary, skips: Iterable[int] = ()) -> list[int]:
    """The ids of one part of any length, without the candidates numbered in ``skips``; the agenda is a heap."""
    ids, order, byte_ids = vocabulary
    symbols, n, skips, turn = list(part), len(part), set(skips), -1
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < n and (rank := order.get(pair := symbols[i] + symbols[j])) is not None:
            heappush(agenda, (rank, i, pair))

    for i in range(n - 1):
        offer(i, i + 1)
    while agenda:
        rank, i, pair = heappop(agenda)
        j = after[i]
        if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue  # one side has been merged since
        turn += 1
        if turn in skips:
            continue
        symbols[i], symbols[j] = pair, ""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    out: list[int] = []
    for s in filter(None, symbols):
        out += [ids[s]] if s in ids else [byte_ids[b] for b in s.encode()]
    return out


class BatchEncoder:
    """Encodes many short parts at once: each turn takes every part's best pair.

    The result is that of ``encode_part``, which long parts still take. Every
    part of every text draws its own skips. What a part becomes under given
    skips is always the same, so that is remembered: a node holds a part with
    the skips so far, and the next skip leads to another node. Nodes are
    forgotten when there are more than ``most_nodes``.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int, most_nodes: int = 500_000):
        self.vocabulary, self.dropout, self.seed, self.most = vocabulary, dropout, seed, most_nodes
        ids, order = vocabulary.ids, vocabulary.order
        self.chars = np.arange(0x110000, dtype="int64") + _UNKNOWN
        for p, i in ids.items():
            if len(p) == 1:
                self.chars[ord(p)] = i
        splits = [
            (ids[p[:k]] << 22 | ids[p[k:]], i, order[p] << 7)
            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        ]
        # A hash table with open addressing; its last entry stands for all other pairs.
        self.pairs, self.merged, self.ranks = (np.array(x, "int64") for x in zip(*splits, (-1, 0, _NEVER)))
        self.bits = len(splits).bit_length() + 3
        self.table = np.full(1 << self.bits, len(splits), "int32")
        left = np.arange(len(splits))
        slot = self._slots(self.pairs[:-1])
        while len(left):
            free = left[self.table[slot[left]] == len(splits)]
            self.table[slot[free]] = free
            left = left[self.table[slot[left]] != left]
            slot[left] = (slot[left] + 1) & (1 << self.bits) - 1
        self._forget()

    def _forget(self) -> None:
        self.first: dict[str, int] = {}
        self.next: dict[int, int] = {}
        self.parts: list[str] = []
        self.skips: list[int] = []  # bit by bit
        self.spelled: list[bytes] = []
        self.turns = np.zeros(1 << 16, "int64")

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype("uint64") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype("int64")

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair."""
        pair = (left << 22 | right).ravel()
        slot = self._slots(pair)
        at = self.table[slot]
        wrong = np.flatnonzero((self.pairs[at] != pair) & (at < len(self.pairs) - 1))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (1 << self.bits) - 1
            at[wrong] = self.table[slot[wrong]]
            wrong = wrong[(self.pairs[at[wrong]] != pair[wrong]) & (at[wrong] < len(self.pairs) - 1)]
        return self.ranks[at].reshape(left.shape), self.merged[at].reshape(left.shape)

    def _encode_short(self, texts: list[str], skips: list[int]) -> tuple[list[bytes], np.ndarray]:
        """The ids of each part under its skips, and how many candidates came up."""
        n = len(texts)
        lengths = np.fromiter(map(len, texts), "int64", n)
        codes = np.array(texts).view("uint32").reshape(n, -1).T
        high = lengths.max() + 2  # a row of cells for each character and one at both ends
        symbol = np.full((high, n), _NONE)
        symbol[1 : len(codes) + 1] = self.chars[codes]
        symbol[np.arange(high)[:, None] > lengths] = _NONE
        rank, merged = np.full((high, n), _NEVER), np.zeros((high, n), "int64")
        rank[:-1], merged[:-1] = self._candidates(symbol[:-1], symbol[1:])
        row = np.repeat(np.arange(high), n)
        table, symbol, merged = rank, symbol.ravel(), merged.ravel()
        rank = table.ravel()
        rank += np.where(rank < _NEVER, row, 0)  # of equal ranks the first comes up
        after, before = np.arange(high * n) + n, np.arange(high * n) - n
        skipping = np.frombuffer(b"".join([s.to_bytes(32, "little") for s in skips]), "uint64").reshape(n, 4).T
        turns, live, turn = np.zeros(n, "int64"), np.arange(n), 0
        while len(live):
            best = table[:, live].min(axis=0)
            going = best < _NEVER
            turns[live[~going]] = turn
            live = live[going]
            at = (best[going] & 127) * n + live
            skipped = (skipping[turn >> 6, live] >> np.uint64(turn & 63) & np.uint64(1)).astype(bool)
            if skipped.any():
                rank[at[skipped]] = _NEVER
                at = at[~skipped]
            gone = after[at]
            follower = after[gone]
            symbol[at], symbol[gone], rank[gone] = merged[at], _NONE, _NEVER
            after[at], before[follower] = follower, at
            changed = np.concatenate([at, before[at]])
            score, merged[changed] = self._candidates(symbol[changed], symbol[np.concatenate([follower, at])])
            rank[changed] = np.where(score < _NEVER, score + row[changed], _NEVER)
            turn += 1
        by_part = symbol.reshape(high, n).T
        held = by_part != _NONE
        flat, ends = by_part[held], np.cumsum(held.sum(axis=1))
        raw, ends = flat.astype("int32").tobytes(), (ends * 4).tolist()
        out = [raw[a:b] for a, b in zip([0, *ends], ends)]
        for k in np.unique(np.repeat(np.arange(n), held.sum(axis=1))[flat >= _UNKNOWN]).tolist():
            spelled: list[int] = []
            for i in by_part[k][held[k]].tolist():
                spelled += [i] if i < _UNKNOWN else [self.vocabulary.bytes[b] for b in chr(i - _UNKNOWN).encode()]
            out[k] = array("i", spelled).tobytes()
        return out, turns

    def _add(self, parts: list[str], skips: list[int]) -> list[int]:
        """New nodes for parts under skips."""
        start, n = len(self.parts), len(parts)
        while len(self.turns) < start + n:
            self.turns = np.append(self.turns, np.zeros_like(self.turns))
        order = np.fromiter(map(len, parts), "int64", n).argsort(kind="stable")
        for low in range(0, n, 4096):  # parts of about one length
            some = order[low : low + 4096].tolist()
            own = [parts[k] for k in some], [skips[k] for k in some]
            spelled, self.turns[start + low : start + low + len(some)] = self._encode_short(*own)
            self.parts += own[0]
            self.skips += own[1]
            self.spelled += spelled
        places = np.empty(n, "int64")
        places[order] = np.arange(start, start + n)
        return places.tolist()

    def __call__(self, texts: list[str], text_keys: np.ndarray) -> list[np.ndarray]:
        """The ids of each text; its key and the place of a part in it decide what the part skips."""
        if len(self.parts) > self.most:
            self._forget()
        cut = [_PART.findall(" " + t)[:-1] if t else [] for t in texts]
        counts = np.fromiter(map(len, cut), "int64", len(cut))
        ends = np.cumsum(counts)
        parts = [p for own in cut for p in own]
        places = np.arange(len(parts)) - np.repeat(ends - counts, counts)
        keys = word_keys(np.repeat(text_keys, counts), places, self.seed)
        long = {k: p for k, p in enumerate(parts) if len(p) > 64}
        for k in long:
            parts[k] = " "
        if new := [p for p in set(parts) if p not in self.first]:
            self.first.update(zip(new, self._add(new, [0] * len(new))))
        node = np.fromiter(map(self.first.__getitem__, parts), "int64", len(parts))
        if self.dropout:
            at, skip, draw = np.arange(len(parts)), np.full(len(parts), -1), 0
            while len(at):
                skip = skip + 1 + _passed(keys[at], draw, self.dropout)
                due = skip < self.turns[node[at]]
                at, skip, draw = at[due], skip[due], draw + 1
                step = (node[at] << 8 | skip).tolist()
                if new := [s for s in set(step) if s not in self.next]:
                    more = [self.skips[s >> 8] | 1 << (s & 255) for s in new]
                    self.next.update(zip(new, self._add([self.parts[s >> 8] for s in new], more)))
                node[at] = np.fromiter(map(self.next.__getitem__, step), "int64", len(step))
        spelled = list(map(self.spelled.__getitem__, node.tolist()))
        for k, p in long.items():
            skips = skipped_turns(int(keys[k]), len(p), self.dropout)
            spelled[k] = array("i", encode_part(p, self.vocabulary, skips)).tobytes()
        return [np.frombuffer(b"".join(spelled[b - n : b]), "int32") for b, n in zip(ends.tolist(), counts.tolist())]


def decoder(vocabulary: Vocabulary):
    """A function from ids to the text that was encoded."""
    spelled = {i: p.encode() for p, i in vocabulary.ids.items()}
    spelled |= {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}
    return lambda ids: b"".join(map(spelled.__getitem__, ids)).decode()[1:]


def _runs(texts: list[str | None], most_chars: int = 300_000) -> Iterator[slice]:
    """All rows in runs of about ``most_chars``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > most_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text).

    Returns doc_id, ``ids``, n_pieces and ``lossless`` (the ids decode to the
    text). Each word of each document is segmented on its own, by ``seed``, the
    doc_id and the word's place. A NULL text has NULL ids, an empty one no ids;
    repeated rows are encoded alike; an empty table gives no rows. The
    vocabulary is read once and sent to the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(Vocabulary.load(model)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*vocabulary.value)
        to_ids, to_text = BatchEncoder(own, dropout, seed), decoder(own)
        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["text_key"].to_numpy()
            for rows in _runs(texts):  # results leave in small batches
                some = texts[rows]
                ids = to_ids([t or "" for t in some], keys[rows])
                missing = np.array([t is None for t in some])
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32(), mask=np.append(missing, False)), np.concatenate(ids)
                )
                same = pa.array([None if t is None else to_text(i.tolist()) == t for t, i in zip(some, ids)], pa.bool_())
                yield pa.record_batch([batch["doc_id"][rows], lists, same], ["doc_id", "ids", "lossless"])

    schema = T.StructType([docs.schema["doc_id"]]).add("ids", T.ArrayType(T.IntegerType())).add("lossless", T.BooleanType())
    coded = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("text_key")).mapInArrow(encode, schema)
    return coded.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_pieces"), "lossless")


def decode_ids(coded: DataFrame, model: str) -> DataFrame:
    """Turn ``coded`` (doc_id, ids) back into doc_id and text; NULL ids give a NULL text."""
    vocabulary = coded.sparkSession.sparkContext.broadcast(tuple(Vocabulary.load(model)))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_text = decoder(Vocabulary(*vocabulary.value))
        for batch in batches:
            yield pd.Series([None if i is None else to_text(i.tolist()) for i in batch], dtype=object)

    return coded.select("doc_id", decode("ids").alias("text"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_texts(corpus_table(spark, root, "documents"), default_model())
