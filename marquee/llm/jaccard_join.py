"""Join documents whose word shingles overlap, exactly, by adaptive multi-match prefixes.

Under one order of all shingles, rare ones first, two similar sets share at
least one shingle in a short prefix of each. A document whose prefix is made of
common shingles lengthens it, and must then share correspondingly more of them
with a partner before the two sets are compared.

Shingles that occur in one document only link nothing, so nearly all documents
leave after the corpus has been asked for shingle counts. For large groups of
near copies, documents are first compared with one pivot of each shingle, then
with the closest document of another component, and at last with all that still
are in other components. Parity sketches, whose differing bits never exceed the
differing shingles, thin these pairs out.
Every pair of similar sets is either compared or already connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import ask_corpus, block_count, block_of, shard_bounds
from marquee.llm.components import stars
from marquee.llm.words import byte_texts, word_keys
from marquee.workspace import materialize

WORDS = 5
PERCENT = 80
MOST_MATCHES = 8
SKETCH_BITS = 2048
CHUNK_ROWS = 2048
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(keys: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit code for each run of so many words."""
    code = np.full(max(0, len(keys) - words + 1), words, np.uint64)
    for i in range(words):
        code = (code ^ keys[i:i + len(code)]) * ODD
        code ^= code >> np.uint64(29)
    return code


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles of a text, sorted; all words are one shingle if they are fewer than ``WORDS``."""
    words = text.lower().split()
    return np.unique(mix(word_keys(words), min(WORDS, len(words)))) if words else np.zeros(0, np.uint64)


def least_overlap(size: int) -> int:
    """Shingles that a set must share with any similar one."""
    return -(-PERCENT * size // 100)


def prefix(codes: np.ndarray, commonness: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles to look for partners by, and how many of them a partner must share.

    ``commonness`` is 8 times the binary logarithm of how many sets hold each
    shingle, rounded. Each further match costs the entries of one more shingle
    and thins out the candidates among all entries.
    """
    order = np.lexsort((codes, commonness))
    shortest = len(codes) - least_overlap(len(codes)) + 1
    longest = min(len(codes), shortest + MOST_MATCHES - 1)
    entries = np.cumsum(np.exp2(commonness[order[:longest]] / 8) - 1)[shortest - 1:]
    if not entries[0]:
        return codes[:0], 1
    matches = 1 + int(np.argmin(entries + entries / np.arange(1, len(entries) + 1) * len(codes) / 100))
    chosen = order[:shortest + matches - 1]
    return codes[chosen[commonness[chosen] > 0]], matches


def sketch(codes: np.ndarray) -> bytes:
    """One bit per bucket of shingles: whether their number is odd."""
    return np.packbits(np.bincount((codes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def first_copies(batches):
    """Distinct texts of a partition, so that very many copies of one text never meet in one task."""
    seen = set()
    for batch in batches:
        new = []
        for digest in batch.column("digest").to_pylist():
            new.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(new, pa.bool_()))


def shingle_profiles(texts: DataFrame) -> DataFrame:
    """Per distinct text (digest, text): its set size; and, if it may have partners, prefix, matches, sketch and set."""
    shards = block_count(texts.sparkSession)

    def sets(table: pa.Table) -> tuple[list[bytes], list[np.ndarray], np.ndarray]:
        unique = dict(zip(table.column("digest").to_pylist(), byte_texts(table.column("text"))))
        digests = sorted(unique)
        found = [shingle_set(unique[d]) for d in digests]
        return digests, found, np.concatenate([*found, np.zeros(0, np.uint64)])

    def ask(table: pa.Table) -> pa.Table:
        codes, counts = np.unique(sets(table)[2], return_counts=True)
        bounds = shard_bounds(codes, shards)
        parts = list(zip(bounds, bounds[1:]))
        low, counts = codes.astype(np.uint32), counts.astype(np.uint32)
        return pa.table({"block": pa.array([table.column("block")[0].as_py()] * shards, pa.int32()),
                         "shard": pa.array(range(shards), pa.int32()),
                         "codes": [low[a:b].tobytes() for a, b in parts], "counts": [counts[a:b].tobytes() for a, b in parts]})

    def answer(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c, np.uint32) for c in table.column("codes").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(codes), return_inverse=True)
        common = np.rint(8 * np.log2(np.maximum(np.bincount(place, counts), 1))).astype(np.uint8)[place]
        ends = np.cumsum([len(c) for c in codes])
        return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                         "common": [part.tobytes() for part in np.split(common, ends[:-1])]})

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        digests, found, every = sets(table)
        codes, place = np.unique(every, return_inverse=True)
        order = np.argsort(replies.column("shard").to_numpy())
        parts = replies.column("common").to_pylist()
        common = np.frombuffer(b"".join(parts[i] for i in order), np.uint8)[place]
        rows, at = [], 0
        for digest, own in zip(digests, found):
            tokens, matches = prefix(own, common[at:at + len(own)]) if len(own) else (own, 1)
            at += len(own)
            partners = len(tokens) > 0
            rows.append((digest, len(own), tokens.view(np.int64) if partners else None, matches,
                         sketch(own) if partners else None, own.tobytes() if partners else None))
        kinds = [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        names=["id", "size", "tokens", "matches", "sketch", "codes"])

    return ask_corpus(texts, ask, "block int, shard int, codes binary, counts binary", answer,
                      "block int, shard int, common binary", finish,
                      "id binary, size long, tokens array<long>, matches int, sketch binary, codes binary")


def possible(size_a: np.ndarray, sketch_a: np.ndarray, size_b: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    """False for pairs whose sketches or sizes differ more than those of similar sets can."""
    total = size_a + size_b
    overlap = -(-PERCENT * total // (100 + PERCENT))
    return (np.bitwise_count(sketch_a ^ sketch_b).sum(-1) <= total - 2 * overlap) & (np.minimum(size_a, size_b) >= overlap)


def sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def pivot_pairs(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Possible links between each document and one pivot, by hash, of each of its prefix shingles."""
    pivots = entries.groupBy("token").agg(F.min(F.struct(F.xxhash64("id").alias("draw"), "id")).alias("pivot"))
    met = entries.join(pivots, "token").select("id", F.col("pivot.id").alias("pivot")).filter("id <> pivot")
    pairs = met.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(profiles.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)

    def thin(batches):
        for batch in batches:
            sides = [x for side in "ab" for x in (batch.column(f"size_{side}").to_numpy(), sketches(batch.column(f"sketch_{side}")))]
            yield batch.select(["a", "b"]).filter(pa.array(possible(*sides)))

    return pairs.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(thin, "a binary, b binary")


def pairs_across(entries: DataFrame, profiles: DataFrame, nearest: bool) -> DataFrame:
    """Possible links between components: all that share as many prefix shingles as both documents ask for.

    With ``nearest``, each document names just its closest partner for each of
    its shingles, which connects most of what is left. The entries of a very
    common shingle are dealt into chunks, and each pair of chunks is a group of its own.
    """
    buckets = (entries.groupBy("token").agg(F.count("*").alias("rows"), F.min("label").alias("x"), F.max("label").alias("y"))
               .filter("x <> y").select("token", F.ceil(F.col("rows") / CHUNK_ROWS).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    dealt = (entries.join(buckets, "token").withColumn("own", own).withColumn("other", other)
             .select("id", "token", "label", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .join(profiles.select("id", "size", "matches", "sketch"), "id"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, labels = table.column("id").to_pylist(), np.unique(np.array(table.column("label").to_pylist(), object), return_inverse=True)[1]
        size, bits, matches, own = table.column("size").to_numpy(), sketches(table.column("sketch")), table.column("matches").to_numpy(), table.column("own").to_numpy()
        within = table.column("low")[0] == table.column("high")[0]
        found = []
        for i in range(len(ids) - 1):
            rest = slice(i + 1, None)
            at = np.flatnonzero((labels[rest] != labels[i]) & (within or own[rest] != own[i])) + i + 1
            at = at[possible(size[i], bits[i], size[at], bits[at])]
            if nearest and len(at):
                at = at[[np.bitwise_count(bits[i] ^ bits[at]).sum(1).argmin()]]
            found += [(ids[i], ids[j], min(matches[i], matches[j])) for j in at]
        a, b, least = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "least": pa.array(least, pa.int32())})

    pairs = dealt.groupBy("token", "low", "high").applyInArrow(compare, "a binary, b binary, least int")
    return pairs.groupBy("a", "b", "least").count().filter(F.lit(nearest) | (F.col("count") >= F.col("least"))).select("a", "b")


def similar(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar indeed."""
    sides = [profiles.select(F.col("id").alias(x), F.col("codes").alias(f"codes_{x}")) for x in "ab"]

    def verify(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("codes_a").to_pylist(), batch.column("codes_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "codes_a", "codes_b").mapInArrow(verify, "a binary, b binary")


def link_texts(profiles: DataFrame) -> DataFrame:
    """Edges (a, b) from each text to the first one of its component, for components of two and more."""
    profiles = profiles.filter("tokens is not null")
    entries = materialize(profiles.select("id", F.explode("tokens").alias("token")))
    links = stars(similar(pivot_pairs(entries, profiles), profiles))
    for nearest in (True, False):
        labelled = entries.join(links.withColumnRenamed("a", "id"), "id", "left").select("id", "token", F.coalesce("b", "id").alias("label"))
        links = stars(links.union(similar(pairs_across(labelled, profiles, nearest), profiles)))
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``n_shingles`` of its set and ``component_id``, the smallest doc_id it is linked with.

    Links hold where the sets' Jaccard similarity is at least ``PERCENT``
    percent, and connect through other documents. A text without words has no
    shingles and no links: its component is its own doc_id. Null ids are never a
    component's id, unless it has no other. Other columns are dropped.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest")
    members = docs.select("doc_id", digest)
    copies = docs.filter("text is not null").select(digest, "text").mapInArrow(first_copies, "digest binary, text string")
    profiles = materialize(shingle_profiles(copies.select("*", block_of(F.col("digest"), block_count(docs.sparkSession)))))
    links = link_texts(profiles)
    texts = (profiles.select(F.col("id").alias("digest"), "size").join(links.withColumnRenamed("a", "digest"), "digest", "left")
             .select("digest", "size", F.coalesce("b", "digest").alias("group")))
    known = members.join(texts, "digest", "left").withColumn("size", F.coalesce("size", F.lit(0)))
    first = known.filter("size > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return known.join(first, "group", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))
