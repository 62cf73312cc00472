"""Near-duplicate groups by SimHash, found through Golay-code keys.

A text's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles. Fingerprints that differ in few bits are found without
comparing all pairs:

* The fingerprint is cut into three segments of 22, 21 and 21 bits. If two
  fingerprints differ in at most two bits, one segment is equal.
* The segment after it differs in at most two bits. Read as a 23-bit word, it
  is decoded to every codeword of the binary Golay code within four bits (one
  or six of them). Words two bits apart always share such a codeword: the one
  nearest to the word between them, which the code puts within three bits.

So equal segment plus codeword index is a join key, at most 18 of them for a
fingerprint. Matches are verified by counting differing bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.components import connected_components
from tradeledger.llm.storage import written

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_DISTANCE = 2
PAIRED_BUCKET = 64  # fingerprints of a larger bucket are linked by shared neighbours instead of pairs
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned number; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, last, strict=False)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = np.array(hashes[at : at + _CHUNK], dtype=np.uint64).astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit column; NULL texts count as empty."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text.cast("binary"))


@lru_cache(maxsize=1)
def _codeword_offsets() -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2,048 syndromes, the error patterns of up to four bits
    that have it (padded by repeats), and each byte's part of a syndrome."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << (bit - 11)
        return word

    single = [remainder(1 << i) for i in range(23)]
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= single[i]
            patterns[syndrome].append(sum(1 << i for i in bits))
    table = np.array([(p * 6)[:6] for p in patterns], dtype=np.int64)
    return table, np.array(single, dtype=np.int64)


def bucket_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Join keys of each unsigned fingerprint, 18 a row; some may repeat."""
    table, single = _codeword_offsets()
    segments = [((fingerprints >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    keys = []
    for i, equal in enumerate(segments):
        near = segments[(i + 1) % len(segments)]
        syndrome = np.zeros_like(near)
        for bit in range(23):
            syndrome ^= np.where(near >> bit & 1, single[bit], 0)
        codewords = (near[:, None] ^ table[syndrome]) >> 11
        keys.append((np.int64(i) << 34 | equal << 12)[:, None] | codewords)
    return np.concatenate(keys, axis=1)


def _bucket_key_column(fingerprint: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def keys(fingerprints: pd.Series) -> pd.Series:
        return pd.Series([np.unique(row) for row in bucket_keys(fingerprints.to_numpy(np.int64).view(np.uint64))])

    return keys(fingerprint)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most two bits.

    ``fingerprints`` has one column ``fp`` of distinct values. Buckets of up to
    ``PAIRED_BUCKET`` fingerprints are joined with themselves and verified. A
    larger bucket, left by a big group of near copies, would give too many pairs:
    each of its fingerprints is listed under itself and its 64 one-bit
    neighbours instead. Those listed together differ in at most two bits, and
    any two that do are listed together, so one link each to the smallest keeps
    them connected.
    """
    keyed = fingerprints.select("fp", F.explode(_bucket_key_column(F.col("fp"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = written(keyed.join(sizes, "key"), "simhash-buckets")

    small = buckets.filter(F.col("n") <= PAIRED_BUCKET)
    a = small.select("key", F.col("fp").alias("a"))
    b = small.select("key", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")

    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint") for i in range(64)))
    crowded = buckets.filter(F.col("n") > PAIRED_BUCKET).select("fp").distinct()
    listed = crowded.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("between")
    )
    first = listed.groupBy("between").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = listed.join(first, "between").filter("fp != b").select(F.col("fp").alias("a"), "b")
    return pairs.union(shared).distinct()


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash, fp, root (of the group's fingerprints) and component_id of every row."""
    prints = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(F.col("text"), shingle_words).alias("fp")),
        "simhash",
    )
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(distinct.select("fp")))
    rooted = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("component", "fp")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("fp", "root").join(named, "root"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, fingerprint (16 hex digits), component_id
    (smallest doc_id of the group). NULL, empty and blank texts have
    fingerprint zero and are linked like any other; rows with a NULL doc_id
    are grouped but never name a group unless it has no other id. An empty
    table gives an empty result.
    """
    return _grouped(docs, shingle_words).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    The row with the smallest doc_id stays; NULL ids come last, and rows that
    share the id are told apart by their text.
    """
    groups = _grouped(docs, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    text_hash = F.xxhash64(docs["text"])
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
