"""Trie of conversations: what they share from their first turn on.

Turns become short ids, laid out four to a row as positional columns. One ROLLUP
over these columns aggregates every prefix inside a row. Longer conversations go
on in further rows, whose group is keyed by the node that the rows before lead
to; the key is a sum of hashes, so it needs no pass for each row.

No conversation and no group of equal ones is gathered in one task: positions
and keys are running totals across range partitions, hot keys are spread in joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written
from tradeledger.operators.common import number_rows, running_totals, spread_join

TURNS_TOGETHER = 4
_TURNS = [f"turn{i}" for i in range(1, TURNS_TOGETHER + 1)]
_KEY = ["key1", "key2"]  # of the node before a row
_IDS_TOGETHER = 1000
_NODE = "conv_id long, depth long, node1 long, node2 long"


def _hash_parts(turns: Sequence[Column]) -> list[Column]:
    """Two 48-bit numbers that stand for turns (some may be NULL) at their place in the conversation."""
    digest = F.md5(F.concat_ws(" ", F.col("block").cast("string"), *(F.hex(t["id"]) for t in turns)).cast("binary"))
    return [F.conv(F.substring(digest, at, 12), 16, 10).cast("bigint") for at in (1, 13)]


def _turn_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations as rows of four turns: conv_id, block, turn1 to turn4, key1, key2 and chars.

    A turn is its id and its length; ``chars`` counts the characters before the row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(" ", F.length(role).cast("string"), role, text).cast("binary")))
    short = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.struct(digest.alias("id"), F.length(text).cast("bigint").alias("chars")).alias("of")
    )
    numbered = number_rows(short, [F.asc_nulls_first("turn"), F.col("of")], "position", within=["conv_id"])
    block = F.floor((F.col("position") - 1) / TURNS_TOGETHER)
    place = F.pmod(F.col("position") - 1, F.lit(TURNS_TOGETHER))
    rows = numbered.groupBy("conv_id", block.alias("block")).agg(
        *(F.max(F.when(place == i, F.col("of"))).alias(t) for i, t in enumerate(_TURNS))
    )
    parts = dict(zip(_KEY, _hash_parts([F.col(t) for t in _TURNS]), strict=True)) | {"chars": _chars(_TURNS)}
    keyed = running_totals(rows, ["block"], parts, within=["conv_id"])
    # A row's own turns do not count for what lies before it.
    keyed = keyed.withColumns({name: F.col(name) - own for name, own in parts.items()})
    if conversations is None:
        return keyed
    silent = conversations.filter("conv_id is not null").select("conv_id").distinct().join(keyed.filter("block = 0").select("conv_id"), "conv_id", "left_anti")
    return keyed.unionByName(silent.select("conv_id", *(F.lit(0).cast("bigint").alias(c) for c in ("block", *parts))), allowMissingColumns=True)


def _chars(turns: Sequence[str]) -> Column:
    return sum((F.coalesce(F.col(t)["chars"], F.lit(0)) for t in turns), F.lit(0).cast("bigint"))


def _prefixes(rows: DataFrame, *figures: str) -> DataFrame:
    """Every distinct prefix with some SQL aggregates of the conversations that start with it.

    Adds depth, the node's key (node1, node2), its parent's (above1, above2), and
    the characters of its last turn and of those before it.
    """
    columns = ", ".join(_TURNS)
    rolled = rows.sparkSession.sql(
        f"""SELECT block, key1, key2, {columns}, min(chars) AS chars, grouping_id() AS missing, {", ".join(figures)}
            FROM {{rows}} GROUP BY block, key1, key2, ROLLUP({columns})""",
        rows=rows,
    )
    # Columns that are rolled up count as 1, 3, 7 and 15.
    held = F.lit(TURNS_TOGETHER) - F.bit_count("missing")
    found = rolled.withColumn("held", held)
    last = F.coalesce(*(F.when(F.col("held") == i, F.col(t)) for i, t in enumerate(_TURNS, 1)))
    # The ends of shorter conversations are no nodes, and only the first row starts at the root.
    found = found.withColumn("last", last).filter((F.col("last").isNotNull()) | ((F.col("held") == 0) & (F.col("block") == 0)))
    empty = F.lit(None).cast(rows.schema["turn1"].dataType)
    parent = [F.when(F.col("held") > i, F.col(t)).otherwise(empty) for i, t in enumerate(_TURNS, 1)]

    def key(turns: list[Column], none: Column) -> list[Column]:
        return [F.when(none, F.col(k)).otherwise(F.col(k) + part) for k, part in zip(_KEY, _hash_parts(turns), strict=True)]

    node, above = key([F.col(t) for t in _TURNS], F.col("held") == 0), key(parent, F.col("held") <= 1)
    length = F.coalesce(F.col("last.chars"), F.lit(0))
    names = [f.rsplit(" ", 1)[1] for f in figures]
    return found.select(
        (F.col("block") * TURNS_TOGETHER + F.col("held")).cast("bigint").alias("depth"),
        *(c.alias(n) for c, n in zip([*node, *above], ("node1", "node2", "above1", "above2"), strict=True)),
        length.alias("length"),
        (F.col("chars") + _chars(_TURNS) - length).alias("before"),
        *names,
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by
    ``turn``, NULL first; equal numbers and repeated rows stay, in a fixed order. A
    NULL role or text is empty; rows without conv_id are left out. Two turns are
    equal if role and text are. ``conversations`` may name conversations without
    turns. Without any conversation there are no rows. Returns

    - conv_id, depth: the smallest conversation that starts so, and the number of turns
    - parent_conv_id: conv_id of the node with one turn less (NULL for the root)
    - n_convs, n_children: conversations that start so, and nodes with one more turn
    - n_leaves: nodes without children from here down
    - saved_tokens: characters that a cache of shared prefixes saves from here down
    - ends_sha256: hash of the ids, in order, of conversations that end here
    """
    rows = written(_turn_rows(turns, conversations), "turn-rows")
    nodes = written(_prefixes(rows, "min(conv_id) AS conv_id", "count(*) AS n_convs"), "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("above1").alias("node1"), F.col("above2").alias("node2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, ["node1", "node2"], "left").fillna(0, ["n_children"]), "trie-children")

    # A conversation owns the nodes of which it is the smallest member: all from some depth on.
    # It shares the characters before them with smaller ones.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"))
    sizes = rows.groupBy("conv_id").agg(F.sum(_chars(_TURNS)).alias("all_chars"))
    shares = sizes.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "all_chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    weighed = spread_join(rows, written(shares, "trie-shares"), ["conv_id"], F.col("block"))
    below = _prefixes(weighed, "sum(shared) AS all_shared", "min_by(shared, conv_id) AS own_shared", "sum(leaf) AS n_leaves")
    below = below.select("node1", "node2", "all_shared", "own_shared", "n_leaves")

    above = nodes.select(F.col("node1").alias("above1"), F.col("node2").alias("above2"), F.col("conv_id").alias("parent_conv_id"))
    placed = spread_join(nodes, above, ["above1", "above2"], F.struct("node1", "node2"))
    joined = placed.join(below, ["node1", "node2"]).join(_end_hashes(rows), ["node1", "node2"], "left")
    saved = F.col("all_shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")
    return joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("n_leaves").cast("bigint").alias("n_leaves"),
        saved.cast("bigint").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _end_hashes(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids: ascending, joined by commas.

    Ids are first joined in stretches. A node's stretches then pass through its
    hash one after the other, so any number of equal conversations fits.
    """
    own = [F.when(F.col("turn1").isNull(), F.col(k)).otherwise(F.col(k) + part) for k, part in zip(_KEY, _hash_parts([F.col(t) for t in _TURNS]), strict=True)]
    last = rows.groupBy("conv_id").agg(F.max(F.struct("block", own[0].alias("node1"), own[1].alias("node2"))).alias("of"))
    stretch = F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("stretch")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = last.groupBy("of.node1", "of.node2", stretch).agg(ids.alias("ids"))
    ordered = joined.repartition("node1", "node2").sortWithinPartitions("node1", "node2", "stretch")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        stretches = (r for b in batches for r in zip(b["node1"].tolist(), b["node2"].tolist(), b["ids"].tolist(), strict=True))
        for node, parts in groupby(stretches, key=lambda r: r[:2]):
            digest = hashlib.sha256(next(parts)[2].encode())
            for part in parts:
                digest.update(f",{part[2]}".encode())
            found.append((*node, digest.hexdigest()))
            if len(found) == _IDS_TOGETHER:
                yield pd.DataFrame(found, columns=["node1", "node2", "ends_sha256"])
                found = []
        yield pd.DataFrame(found, columns=["node1", "node2", "ends_sha256"])

    return ordered.mapInPandas(hashed, "node1 long, node2 long, ends_sha256 string")
