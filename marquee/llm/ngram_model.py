"""Score texts with an n-gram model whose counts cover all training documents.

The model is a trie of words and their successors, split into shards by the
first word. Its levels are Elias-Fano coded: the words, monotone pointers to
each word's successors, and the successors, searched within their word's range.
Each successor has its smoothed probability in one byte. Blocks of documents
send their distinct n-grams to the shards and get counts and probabilities back.

Words are known by 64-bit hashes, successors by the upper 32 bits of theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import ask_corpus, block_count, block_of, shard_bounds
from marquee.llm.succinct import EliasFano
from marquee.llm.words import byte_texts, word_keys

DISCOUNT = 0.75
# Each step of a stored byte is this much of a decimal logarithm; 0 means that the successor is not in the trie.
STEP = 0.04
END = np.zeros(1, np.uint64)
CODE = np.uint64(32)


class Trie:
    """Words with counts, and their successors with probabilities."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, owner: np.ndarray, successor: np.ndarray, found: np.ndarray):
        """Sorted words and their counts; for each sorted pair its word's place, successor code and count."""
        self.words, self.counts = EliasFano(words), counts
        self.pointers = EliasFano(np.searchsorted(owner, np.arange(len(words) + 1)))
        self.successors = EliasFano(owner.astype(np.uint64) << CODE | successor)
        share = np.log10((found - DISCOUNT) / counts[owner]) if len(owner) else np.zeros(0)
        self.bytes = (1 + np.ceil(-share / STEP)).clip(1, 255).astype(np.uint8)

    def word(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each word or -1, its count, and the number of different successors."""
        place = self.words.find(keys)
        known = place >= 0
        count, kinds = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
        count[known] = self.counts[place[known]]
        kinds[known] = self.pointers[place[known] + 1] - self.pointers[place[known]]
        return place, count, kinds

    def successor(self, place: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The stored byte of each successor of the words at the given places."""
        out, known = np.zeros(len(codes), np.uint8), place >= 0
        at = self.successors.find(place[known].astype(np.uint64) << CODE | codes[known])
        out[known] = np.where(at >= 0, self.bytes[at] if len(self.bytes) else 0, 0)
        return out


def sequences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a block's texts, each text's end included.

    Returns the row of each token, the block's sorted words, each token's place
    among them, and the sorted pairs of a token with the one before it, as
    numbers, with each token's place among those.
    """
    keys = [np.append(word_keys(t.lower().split()), END) for t in byte_texts(table.column("text"))]
    row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    word, words = pd.factorize(np.concatenate(keys), sort=True)
    pair, pairs = pd.factorize(np.append(word[-1:], word[:-1]) * len(words) + word, sort=True)
    return row, words, word, pairs, pair


def total(arrays: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(arrays), kind)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text (doc_id, text) with a model of those where ``learn`` holds.

    Per document: ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens`` (all of them), ``base_score`` (decimal log
    probability under smoothed word frequencies alone) and ``score`` (under the
    n-gram model, which falls back on those). A null text counts as empty. With
    nothing to learn from, both scores are 0. Other columns are dropped.
    """
    shards = block_count(docs.sparkSession)

    def ask(table: pa.Table) -> pa.Table:
        row, words, word, pairs, pair = sequences(table)
        learned = table.column("learn").to_numpy()[row]
        counts, found = (np.bincount(x[learned], minlength=n).astype(np.uint32) for x, n in ((word, len(words)), (pair, len(pairs))))
        owner, successor = np.divmod(pairs, len(words))
        kinds = np.bincount(owner, minlength=len(words)).astype(np.uint32)
        codes = (words[successor] >> CODE).astype(np.uint32)
        bounds = shard_bounds(words, shards)
        pair_bounds = np.searchsorted(owner, bounds)
        columns = {"words": (words, bounds), "counts": (counts, bounds), "kinds": (kinds, bounds),
                   "codes": (codes, pair_bounds), "found": (found, pair_bounds)}
        return pa.table({"block": pa.array([table.column("block")[0].as_py()] * shards, pa.int32()), "shard": pa.array(range(shards), pa.int32())}
                        | {name: [x[a:b].tobytes() for a, b in zip(at, at[1:])] for name, (x, at) in columns.items()})

    def answer(table: pa.Table) -> pa.Table:
        words, counts, kinds, codes, found = (total(table.column(name).to_pylist(), kind) for name, kind in (
            ("words", np.uint64), ("counts", np.uint32), ("kinds", np.uint32), ("codes", np.uint32), ("found", np.uint32)))
        seen = counts > 0
        own, place = np.unique(words[seen], return_inverse=True)
        sums = np.bincount(place, counts[seen], len(own))
        owner = np.full(len(words), -1)
        owner[seen] = place
        owner = np.repeat(owner, kinds)
        taught = found > 0
        pairs, place = np.unique(owner[taught].astype(np.uint64) << CODE | codes[taught], return_inverse=True)
        trie = Trie(own, sums, (pairs >> CODE).astype(np.int64), pairs & np.uint64(0xFFFFFFFF), np.bincount(place, found[taught], len(pairs)))
        replies = []
        for asked, each, wanted in zip(*(table.column(name).to_pylist() for name in ("words", "kinds", "codes"))):
            at, count, different = trie.word(np.frombuffer(asked, np.uint64))
            stored = trie.successor(np.repeat(at, np.frombuffer(each, np.uint32)), np.frombuffer(wanted, np.uint32))
            replies.append((count.tobytes(), different.tobytes(), stored.tobytes()))
        counts, kinds, stored = zip(*replies)
        return pa.table({"block": table.column("block"), "shard": table.column("shard"), "counts": counts, "kinds": kinds, "stored": stored,
                         "tokens": pa.array([int(sums.sum())] * len(replies), pa.int64()), "distinct": pa.array([len(own)] * len(replies), pa.int64())})

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        row, words, word, pairs, pair = sequences(table)
        replies = replies.sort_by("shard")
        count = total(replies.column("counts").to_pylist(), np.uint64).astype(float)
        kinds = total(replies.column("kinds").to_pylist(), np.uint32)
        stored = total(replies.column("stored").to_pylist(), np.uint8)
        tokens, distinct = (sum(replies.column(c).to_pylist()) for c in ("tokens", "distinct"))
        alone = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
        fallback = np.where(count > 0, DISCOUNT * kinds / np.maximum(count, 1), 1.0)
        before, after = np.divmod(pairs, len(words))
        chained = np.where(stored > 0, 10 ** (-STEP * (stored - 1.0)), 0) + fallback[before] * alone[after]
        sums = [np.bincount(row, x, table.num_rows) for x in ((count > 0)[word], np.log10(alone)[word], np.log10(chained)[pair])]
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": np.bincount(row, minlength=table.num_rows),
                         "n_known": sums[0].astype(np.int64), "train_tokens": np.full(table.num_rows, tokens, np.int64),
                         "base_score": sums[1], "score": sums[2]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                         block_of(F.struct("doc_id", F.crc32(F.col("text").cast("binary"))), shards))
    return ask_corpus(blocks, ask, "block int, shard int, words binary, counts binary, kinds binary, codes binary, found binary", answer,
                      "block int, shard int, counts binary, kinds binary, stored binary, tokens long, distinct long", finish,
                      f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
