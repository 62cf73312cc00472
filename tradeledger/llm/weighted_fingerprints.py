"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often they occur. Each sample draws,
from random numbers fixed by the word alone, a level at or below the word's
weight and a rank for it, and keeps the word and level of lowest rank (Ioffe's
scheme, with gamma-distributed steps and ranks). Two texts keep the same sample
with a probability equal to their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger ones. So the share of equal
samples in two fingerprints estimates how alike the texts are. Every sample has
its own step, level and rank for a word, so samples are independent.

A step is the sum of two exponential draws, -log u and -log v, and its random
shift is the second one's share. A weight w then reaches level 0 while w*u < 1,
as most words do, and the scheme's formulas need the logarithms only beyond.

Everything runs as DataFrame expressions on long and double columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
HEX_DIGITS = 4  # of each sample in the fingerprint
_LAST = 1e30  # puts words that a text lacks behind all others
_BLOCK = 4  # samples computed from one row; more make methods too long to be compiled well


def word_array(text: Column) -> Column:
    """Lower-case words between white space; a blank text has one empty word."""
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\r\f\x0b")), r"\s+")


def _uniform(bits: Column, start: int, length: int) -> Column:
    """A number strictly between 0 and 1 from some bits of a hash."""
    part = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << length) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-length)


def _sample(term: Column, weights: list[str], number: Column) -> list[Column]:
    """Rank and name of a term in one sample for each weight, as one long: 39 bits of rank above 24 bits of name."""
    bits = F.xxhash64(term.bitwiseXOR(number * F.lit(0x9E3779B97F4A7)))
    more = F.xxhash64(bits)
    u, v = _uniform(bits, 0, 21), _uniform(bits, 21, 21)
    lowest = -F.log(_uniform(more, 0, 32) * _uniform(more, 32, 32)) * u
    out: list[Column] = []
    for weight in weights:
        w = F.col(weight)
        level = F.floor(F.log(w * u) / -F.log(u * v)) + 1
        # Outside the branches, so that all weights share what a word's draws cost.
        rank = lowest * F.when(w == 0, _LAST).when(w * u < 1, 1.0).otherwise(F.pow(u * v, level))
        # An odd factor gives every level of a term its own name.
        name = term.bitwiseXOR(F.when(w * u < 1, F.lit(0).cast("bigint")).otherwise(level * F.lit(0x9E3779B1)))
        rank = F.shiftleft((F.least(rank, F.lit(31.0)) * F.lit(2.0**34)).cast("bigint"), 24)
        packed = rank.bitwiseOR(name.bitwiseAND(F.lit((1 << 24) - 1)))
        out.append(F.when(w == F.col(weights[0]), out[0]).otherwise(packed) if out else packed)
    return out


def weighted_signatures(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fingerprints of several text columns: one row for each distinct ``keys``.

    Rows with equal keys are read as one text. NULL counts as empty.
    """
    sides = F.array(*(F.struct(F.lit(i).alias("side"), F.coalesce(c, F.lit("")).alias("text")) for i, c in enumerate(columns)))
    words = texts.select(*keys, F.explode(sides).alias("of")).select(*keys, "of.side", F.explode(word_array(F.col("of.text"))).alias("word"))
    weights = [f"_w{i}" for i in range(len(columns))]
    terms = (
        words.select(*keys, "side", F.xxhash64("word").alias("_term"))
        .groupBy(*keys, "_term")
        .agg(*(F.count_if(F.col("side") == i).cast("double").alias(w) for i, w in enumerate(weights)))
    )
    blocks = terms.withColumn("_block", F.explode(F.array(*(F.lit(i) for i in range(SAMPLES // _BLOCK)))))
    lowest = []
    for j in range(_BLOCK):
        ranks = _sample(F.col("_term"), weights, F.col("_block") * _BLOCK + j)
        lowest += [F.min(r).alias(f"_s{i}_{j}") for i, r in enumerate(ranks)]
    kept = blocks.groupBy(*keys, "_block").agg(*lowest)

    def digits(i: int) -> Column:
        return F.concat(*(F.right(F.lpad(F.lower(F.hex(f"_s{i}_{j}")), 16, "0"), F.lit(HEX_DIGITS)) for j in range(_BLOCK)))

    parts = kept.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_block", *(digits(i).alias(c) for i, c in enumerate(columns))))).alias("_parts"))
    return parts.select(*keys, *(F.array_join(f"_parts.{c}", "").alias(c) for c in columns))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples in two fingerprints: estimated generalised Jaccard similarity."""
    same = (
        (F.substring(a, i * HEX_DIGITS + 1, HEX_DIGITS) == F.substring(b, i * HEX_DIGITS + 1, HEX_DIGITS)).cast("int")
        for i in range(SAMPLES)
    )
    return reduce(lambda x, y: x + y, same) / F.lit(float(SAMPLES))
