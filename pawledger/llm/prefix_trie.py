"""The trie of conversations: how much of them begins alike, and what sharing it saves.

A node is a sequence of turns that some conversations begin with. The trie is
built by halving its depth, as in a van Emde Boas layout: conversations are cut
at half depth, the beginnings up to the cut are named, and the upper trie and
the lower forests below the named beginnings are cut in the same way, all at
once. A trie of depth *d* so takes log *d* steps and not *d*. Totals return
the same way: each forest's total is grafted onto the nodes above its cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.sources.storage import materialize

NODE = ("depth", "name")
# Conversation ids that are joined to one text before the ids of a node are hashed.
ID_RANGE = 4096


def number_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
                 ) -> DataFrame:
    """``(conv, place, role, text)``: the turns of each conversation numbered
    from 1 in the order of ``turn`` (NULL first, ties by role and text). NULL
    roles and texts become empty; rows without a conversation are left out."""
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv", F.row_number().over(order).alias("place"), "role", "text")


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def name_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conversation and each of its beginnings, the empty
    one included: ``conv``, ``depth``, ``name`` (the same for equal
    beginnings), ``above`` (the name of the beginning one turn shorter),
    ``words`` of the last turn and ``length`` of the conversation."""
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    # The role's length keeps "ab" + "c" apart from "a" + "bc".
    content = _digest(F.length("role").cast("string").cast("binary"), F.lit(b":"), F.col("role").cast("binary"),
                      F.col("text").cast("binary"))
    rows = turns.select("conv", F.col("place").alias("depth"), content.alias("block"), words.alias("words"))
    empty = F.lit(b"")
    rows = rows.unionByName(conversations.select(F.col("conv"), F.lit(0).alias("depth"), empty.alias("block"), F.lit(0).alias("words")))
    longest = turns.agg(F.max("place")).first()[0] or 0
    order = Window.partitionBy("conv").orderBy("depth")
    steps = [1 << k for k in range(longest.bit_length())]
    # Blocks of twice the size, until each cut has the turns between it and the cut before.
    for half in steps[:-1]:
        joined = _digest(F.lag("block", half).over(order), F.col("block"))
        rows = rows.withColumn("block", F.when((F.col("depth") % (2 * half) == 0) & (F.col("depth") > 0), joined).otherwise(F.col("block")))
    rows = rows.withColumn("name", empty)
    # Cuts at half depth first, then those at a quarter and three quarters, and so on.
    for step in reversed(steps):
        named = _digest(F.lag("name", step).over(order), F.col("block"))
        rows = rows.withColumn("name", F.when(F.col("depth") % (2 * step) == step, named).otherwise(F.col("name")))
    everything = Window.partitionBy("conv")
    return rows.select("conv", "depth", "name", F.lag("name", 1).over(order).alias("above"), "words",
                       F.max("depth").over(everything).alias("length"))


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``depth``, ``name`` and ``ends_sha256`` of each beginning that is a
    whole conversation: the digest of the ids, ascending and joined by commas.

    Ids are joined range by range, and a node's ranges stream through its
    hash in order, so no node has to fit in memory."""
    part = F.floor(F.col("conv") / ID_RANGE)
    ids = ends.groupBy(*NODE, part.alias("part")).agg(F.sort_array(F.collect_list("conv")).alias("ids")).select(
        *NODE, "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        done: tuple[list, list, list] = ([], [], [])

        def close() -> None:
            if now is not None:
                for column, value in zip(done, (*now, digest.hexdigest())):
                    column.append(value)

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(done[0], pa.int32()), pa.array(done[1], pa.binary()),
                                              pa.array(done[2], pa.string())], [*NODE, "ends_sha256"])
            for column in done:
                column.clear()
            return out

        for batch in batches:
            for depth, name, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (depth, name) == now:
                    digest.update(b",")
                else:
                    close()
                    now, digest = (depth, name), hashlib.sha256()
                digest.update(text.encode())
            yield rows()
        close()
        yield rows()

    sorted_ids = ids.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return sorted_ids.mapInArrow(run, "depth int, name binary, ends_sha256 string")


def _with_totals(nodes: DataFrame, prefixes: DataFrame, longest: int) -> DataFrame:
    """``nodes`` with ``saved`` and ``leaves`` summed over their subtrees.

    Before step *k* they hold the totals down to the next multiple of 2^k. The
    nodes at its odd multiples then add theirs to all nodes above them, up to
    the multiple before."""
    first = {c: F.max(c).alias(c) for c in nodes.columns if c not in (*NODE, "conv", "saved", "leaves")}
    for k in range(longest.bit_length()):
        step = 1 << k
        cut = nodes.where(F.col("depth") % (2 * step) == step).select(
            F.col("conv").alias("_conv"), (F.col("depth") / step - 1).cast("int").alias("_part"), "saved", "leaves")
        # Any conversation of a node passes through the nodes above it.
        above = prefixes.where((F.col("length") >= step) & (F.floor(F.col("depth") / step) % 2 == 0))
        grafts = cut.join(above, (F.col("_conv") == F.col("conv")) & (F.col("_part") == F.floor(F.col("depth") / step))).groupBy(
            *NODE).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
        nodes = materialize(nodes.unionByName(grafts, allowMissingColumns=True).groupBy(*NODE).agg(
            F.min("conv").alias("conv"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), *first.values()), "trie")
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of conversations.

    ``conv_id`` (the smallest conversation that begins with the node) and
    ``depth`` name a node; ``parent_conv_id`` names its parent, one turn above
    (NULL for the root, which has no turns). ``n_convs`` conversations begin
    with it, ``ends_sha256`` is a digest of the ids of those that end there,
    ``n_children`` nodes follow it, and ``n_leaves`` nodes of its subtree have
    none. ``saved_tokens`` are the words that need not be processed again when
    the turns of the subtree are each processed once.

    ``conversations`` lists ids that may have no turns; without it only those
    in ``turns`` count. Turns are ordered as in :func:`number_turns`; repeated
    rows are turns of their own. Other columns are not read. Without any
    conversation there are no nodes.
    """
    numbered = materialize(number_turns(turns, conv, turn, role, text), "turns")
    ids = numbered.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv")))
    prefixes = materialize(name_prefixes(numbered, ids.distinct()), "prefixes")
    longest = prefixes.agg(F.max("depth")).first()[0] or 0
    nodes = prefixes.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
                                        F.max("words").alias("words"), F.max("above").alias("above"))
    nodes = materialize(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("name")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends = _hashed_ids(prefixes.where("depth = length"))
    parts = nodes.unionByName(children, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True)
    whole = parts.groupBy(*NODE).agg(F.min("conv").alias("conv"), *[
        F.max(c).alias(c) for c in ("n_convs", "words", "above", "n_children", "ends_sha256")])
    own = whole.select(*NODE, "conv", "n_convs", "above", F.coalesce("n_children", F.lit(0)).alias("n_children"), "ends_sha256",
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaves"))
    trie = _with_totals(materialize(own, "trie"), prefixes, longest)
    parents = trie.select((F.col("depth") + 1).alias("_depth"), F.col("name").alias("_above"), F.col("conv").alias("parent_conv_id"))
    found = trie.join(parents, (F.col("depth") == F.col("_depth")) & (F.col("above") == F.col("_above")), "left")
    return found.select(F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                        "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
