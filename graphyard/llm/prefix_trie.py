"""The trie of conversations: which openings they share, and what sharing them saves.

Each distinct opening, the first ``d`` turns of some conversation, is a node. Figures of whole subtrees
come from an Euler tour:

1. Every node has an arc into it and one out of it. An arc in is followed by the arc into the first
   child, or by the node's own arc out; an arc out by the arc into the next sibling, or by the parent's
   arc out. So the arcs form one linked list that walks around the tree.
2. The list is ranked, which gives each arc its position in the tour.
3. Values laid on the arcs are summed along the tour. The sum over a subtree is the difference
   of the running totals at the node's two arcs.

An opening is known by the position, role and text of its turns, as a 128-bit hash that grows turn by
turn. Nodes are numbered by their first conversation, so neighbours in the tour mostly
have neighbouring numbers, which is what keeps ranking the list short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphyard.llm.order import BLOCK, list_positions, numbered, positions, running
from graphyard.session import store


def openings(turns: DataFrame, size: Column | None = None, block: int = BLOCK) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth`` (from 1), ``size`` and the hashes ``a``, ``b`` of the opening that
    ends with it, ``up_a``, ``up_b`` of the one before. See :func:`prefix_trie` for the arguments."""
    said = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.withColumn("size", (F.char_length("text") if size is None else size).cast("long"))
    said = positions(said, "conv_id", ["turn", "role", "text"])
    marks = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in enumerate(("own_a", "own_b"))]
    marked = store(said.select("conv_id", "position", "size", *marks), tag="turn_marks")
    longest = marked.agg(F.max("position")).first()[0]
    summed = running(marked, "position", {"a": "own_a", "b": "own_b"}, (longest or 0) + 1, ["conv_id"],
                     F.bit_xor, lambda x, y: x.bitwiseXOR(y), block)
    return summed.select("conv_id", (F.col("position") + 1).alias("depth"), "size", "a", "b",
                         F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None,
                block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where each conversation ends in it.

    The first table has a row per node, the root included: ``conv_id`` (the smallest of the conversations that
    open so) and ``depth``, which name the node; ``parent_conv_id``, with which the parent is named (NULL for the
    root); ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes of the subtree; and ``saved``, what storing
    the subtree's turns once saves: ``size`` of a node's last turn for every conversation after the first.
    ``size`` is an expression over ``role`` and ``text``, by default the number of characters.
    The second table has ``conv_id``, and ``node_conv_id`` and ``depth`` of the node that is the whole conversation.

    Turns are ordered by ``turn``, NULL first, then by role and text; rows that repeat are turns of their own. NULL
    roles and texts count as empty, and rows without a ``conv_id`` take no part. ``conversations`` may add ids that
    have no turns; they end at the root. Other columns are not read. Without any conversation both
    tables are empty. ``block`` bounds the rows that are sorted or ranked together.
    """
    said = store(openings(turns, size, block), tag="openings")
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    lengths = store(ids.distinct().join(said.groupBy("conv_id").agg(F.max("depth").alias("depth")), "conv_id", "left")
                    .select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth")), tag="conversation_lengths")

    none = F.lit(0).cast("long")
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), none.alias("a"), none.alias("b"), "conv_id", "n_convs", none.alias("size"),
        F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"))
    nodes = said.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
                                                F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    nodes = store(numbered(root.unionByName(nodes), ["conv_id", "depth"], "node"), tag="trie_nodes")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = store(nodes.join(above, ["depth", "up_a", "up_b"], "left")
                   .select("node", "conv_id", "depth", "n_convs", "size", "parent", "parent_conv_id"), tag="trie_links")
    families = store(linked.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.min("node").alias("first_child"), F.count("*").alias("n_children")), tag="trie_families")
    linked = store(linked.join(families, "node", "left"), tag="trie_links")

    # Arcs: into a node 2 * node, out of it 2 * node + 1.
    children = store(numbered(linked.filter("parent IS NOT NULL").select("parent", "node"), ["parent", "node"], "row"), tag="siblings")
    later = children.select((F.col("row") - 1).alias("row"), "parent", F.col("node").alias("sibling"))
    after_out = children.join(later, ["row", "parent"], "left").select(
        (2 * F.col("node") + 1).alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"))
    after_in = linked.select((2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"))
    last = linked.filter("parent IS NULL").select((2 * F.col("node") + 1).alias("id"), F.lit(-1).cast("long").alias("next"))
    tour = list_positions(after_in.unionByName(after_out).unionByName(last).withColumn("length", F.lit(1).cast("long")), 2 * block)

    arcs = tour.select(F.floor(F.col("id") / 2).alias("node"), (F.col("id") % 2 == 0).alias("enters"), "position").join(linked, "node").select(
        "node", "enters", "position",
        F.when(F.col("enters") & F.col("first_child").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        F.when(F.col("enters"), (F.col("n_convs") - 1) * F.col("size")).otherwise(0).alias("saving"))
    summed = running(store(arcs, tag="arcs"), "position", {"leaves": "leaf", "savings": "saving"}, 2 * nodes.count(), block=block)
    over = lambda total, own: F.sum(F.when(F.col("enters"), F.col(own) - F.col(total)).otherwise(F.col(total)))
    subtrees = summed.groupBy("node").agg(over("leaves", "leaf").alias("n_leaves"), over("savings", "saving").alias("saved"))
    trie = linked.join(subtrees, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved")

    ends = lengths.join(said.select("conv_id", "depth", "a", "b"), ["conv_id", "depth"], "left")
    names = nodes.select("depth", "a", "b", F.col("conv_id").alias("node_conv_id"))
    ends = ends.withColumns({"a": F.coalesce("a", none), "b": F.coalesce("b", none)}).join(names, ["depth", "a", "b"])
    return trie, ends.select("conv_id", "node_conv_id", "depth")
