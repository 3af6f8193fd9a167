"""Walks over parent pointers and chain pointers in O(log depth) rounds.

Every node of these structures has at most one outgoing pointer (a parent,
or the next row of a chain), so walks are deterministic.  Instead of one
join per level (a deep chain of 40 levels would take 40 rounds) both walks
use pointer jumping: each round a node's pointer is replaced by its
pointer's pointer, doubling the distance covered.  A round is one join of
the state with itself, and its result is written as a table under the work
folder, so lineage stays short and a lost executor costs one round.

``climb`` labels every node with where its upward walk ends, ``rooted`` only picks
the nodes whose walk ends at a root, and
``subtree_sums`` adds up values over everything below each node; both are linear
in the number of nodes per round.  ``paths_from`` lists what the given starts
reach, ``functional_paths`` what every node reaches, with hop counts; their size
is that of the answer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsweep.session import stored

ROOT, BROKEN, BLOCKED, CYCLE = "root", "broken", "blocked", "cycle"


def _round(df: DataFrame) -> DataFrame:
    """Store one round's state; the next round reads it from its files.

    A round's plan refers to the previous state several times, so without
    storing every round plans would grow geometrically.  Each round costs
    one job that computes and writes the state, and one small job that
    counts its unfinished rows.
    """
    return stored(df, "walk")


def _sizes(df: DataFrame, pending) -> tuple[int, int]:
    """Rows of ``df`` and rows still matching ``pending``, in one job."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(pending.cast("int")), F.lit(0)).alias("p")).first()
    return int(row["n"]), int(row["p"])


def climb(nodes: DataFrame, id_col: str, parent_col: str, group_col: str | None = None) -> DataFrame:
    """Follow parent pointers up from every node.

    A link is followed when the parent exists and, if ``group_col`` is given,
    has the same value in it (a tree walk that must stay with one owner).
    Returns ``(id, top, depth, end)``: the last node reached, the number of
    links followed, and why the walk stopped there: ``root`` (null parent),
    ``broken`` (the parent names no node), ``blocked`` (the parent's group
    differs) or ``cycle`` (the walk never stops; ``top`` and ``depth`` null).
    """
    cols = [F.col(id_col).alias("id"), F.col(parent_col).alias("parent")]
    if group_col:
        cols.append(F.col(group_col).alias("grp"))
    n = nodes.select(*cols)
    p = n.select(F.col("id").alias("pid"), *([F.col("grp").alias("pgrp")] if group_col else []))
    step = n.join(p, F.col("parent") == F.col("pid"), "left")
    term = F.when(F.col("parent").isNull(), F.lit(ROOT)).when(F.col("pid").isNull(), F.lit(BROKEN))
    if group_col:
        term = term.when(~F.coalesce(F.col("grp") == F.col("pgrp"), F.lit(False)), F.lit(BLOCKED))
    s = step.select("id", "parent", term.alias("term"))

    a, b = s.alias("a"), s.alias("b")
    state = a.join(b, (F.col("a.parent") == F.col("b.id")) & F.col("a.term").isNull(), "left").select(
        F.col("a.id").alias("id"),
        F.when(F.col("a.term").isNotNull(), F.col("a.id")).otherwise(F.col("a.parent")).alias("cur"),
        F.when(F.col("a.term").isNotNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
        F.coalesce(F.col("a.term"), F.col("b.term")).alias("end"),
    )
    state = _round(state)
    total, live = _sizes(state, F.col("end").isNull())
    bound = math.ceil(math.log2(max(total, 2))) + 2
    rounds = 0
    done, moving = state.where(F.col("end").isNotNull()), state.where(F.col("end").isNull())
    while live > 0:
        if rounds >= bound:
            state = state.withColumn("end", F.coalesce(F.col("end"), F.lit(CYCLE)))
            break
        # Finished nodes stay in the files of their round; only moving ones are joined and written again.
        x, y = moving.alias("x"), state.alias("y")
        moved = x.join(y, F.col("x.cur") == F.col("y.id")).select(
            F.col("x.id").alias("id"),
            F.col("y.cur").alias("cur"),
            (F.col("x.depth") + F.col("y.depth")).alias("depth"),
            F.col("y.end").alias("end"),
        )
        moved = _round(moved)
        state = done.unionByName(moved)
        _, live = _sizes(moved, F.col("end").isNull())
        done, moving = done.unionByName(moved.where(F.col("end").isNotNull())), moved.where(F.col("end").isNull())
        rounds += 1
    cyc = F.col("end") == CYCLE
    return state.select(
        "id",
        F.when(cyc, F.lit(None)).otherwise(F.col("cur")).alias("top"),
        F.when(cyc, F.lit(None)).otherwise(F.col("depth")).cast("int").alias("depth"),
        "end",
    )


def rooted(nodes: DataFrame, id_col: str, parent_col: str, group_col: str) -> DataFrame:
    """The rows of ``nodes`` from which ``climb`` ends at a root of the same group.

    For callers that need neither tops nor depths.  Nodes are numbered once, and the
    rounds move these numbers, a fraction of the size of ids.
    """
    nodes = _round(nodes.withColumn("__node", F.monotonically_increasing_id()))
    ids = nodes.groupBy(F.col(id_col).alias("__id"), F.col(group_col).alias("__group")).agg(F.min("__node").alias("__up"))
    links = nodes.where(F.col(parent_col).isNotNull()).join(ids, (F.col(parent_col) == F.col("__id")) & (F.col(group_col) == F.col("__group")))
    roots = nodes.where(F.col(parent_col).isNull()).select("__node", F.lit(None).cast("long").alias("__up"))
    state = _round(roots.unionByName(links.select("__node", "__up")))
    pending = F.col("__up").isNotNull()
    total, live = _sizes(state, pending)
    done, moving = state.where(~pending), state.where(pending)
    for _ in range(math.ceil(math.log2(max(total, 2))) + 1):  # more only go round in a cycle
        if not live:
            break
        above = done.unionByName(moving).select(F.col("__node").alias("via"), F.col("__up").alias("further"))
        moved = _round(moving.join(above, F.col("__up") == F.col("via")).select("__node", F.col("further").alias("__up")))
        _, live = _sizes(moved, pending)
        done, moving = done.unionByName(moved.where(~pending)), moved.where(pending)
    return nodes.join(done, "__node", "left_semi").drop("__node")


def reachable(nodes: DataFrame, id_col: str, next_col: str, starts: DataFrame) -> DataFrame:
    """``key``: every node reached from the ``starts`` (``key``) by following ``next_col``, themselves included.

    Each round doubles the distance of the jumps, which takes one row for each
    node, so a chain of length L costs log2(L) rounds and no list of paths.
    """
    links = nodes.select(F.col(id_col).alias("id"), F.col(next_col).alias("next"))
    known = links.select(F.col("id").alias("key")).distinct()
    jumps = _round(links.join(known, F.col("next") == F.col("key"), "left_semi"))
    reached = _round(known.join(starts.select("key"), "key", "left_semi"))
    while True:
        ahead = jumps.join(reached, F.col("id") == F.col("key"), "left_semi").select(F.col("next").alias("key"))
        new = _round(ahead.distinct().join(reached, "key", "left_anti"))
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        further = jumps.select(F.col("id").alias("via"), F.col("next").alias("after"))
        jumps = _round(jumps.join(further, F.col("next") == F.col("via")).select("id", F.col("after").alias("next")))


def subtree_sums(nodes: DataFrame, id_col: str, parent_col: str, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(id_col, *values)``: each node's values added up over itself and all nodes below it.

    In round k every node hands what it has gathered to the node 2^k above it.
    It has then gathered all that lies less than 2^(k+1) below it, each node once,
    so no list of ancestors is made.  A parent that names no node, or the node
    itself, ends the walk.  Also returns the ids whose way up never ends; only of
    those that lie on a cycle the sums mean nothing.
    """
    up = nodes.select(F.col(id_col).alias("known"))
    state = nodes.join(up, (F.col(parent_col) == F.col("known")) & (F.col(parent_col) != F.col(id_col)), "left")
    state = _round(state.select(id_col, F.col("known").alias("up"), *values))
    total, live = _sizes(state, F.col("up").isNotNull())
    for _ in range(math.ceil(math.log2(max(total, 2))) + 1):
        if not live:
            break
        given = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("to")).agg(*(F.sum(v).alias(f"__{v}") for v in values))
        above = state.where(F.col("up").isNotNull()).select(F.col(id_col).alias("via"), F.col("up").alias("further"))
        state = _round(
            state.join(given, F.col(id_col) == F.col("to"), "left")
            .join(above, F.col("up") == F.col("via"), "left")
            .select(id_col, F.col("further").alias("up"), *((F.col(v) + F.coalesce(f"__{v}", F.lit(0))).alias(v) for v in values))
        )
        _, live = _sizes(state, F.col("up").isNotNull())
    return state.select(id_col, *values), state.where(F.col("up").isNotNull()).select(id_col)


def at_or_below(nodes: DataFrame, id_col: str, parent_col: str, tops: DataFrame) -> DataFrame:
    """``key``: the ``tops`` (``key``) among the nodes, and every node below one of them, at any depth."""
    tops = tops.select(F.col("key").alias("top")).distinct()
    state = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("up")).join(tops, F.col("id") == F.col("top"), "left")
    state = _round(state.select("id", "up", F.col("top").isNotNull().alias("inside")))
    pending = F.col("up").isNotNull() & ~F.col("inside")
    total, live = _sizes(state, pending)
    done, moving = state.where(~pending), state.where(pending)
    for _ in range(math.ceil(math.log2(max(total, 2))) + 1):  # more only go round in a cycle
        if not live:
            break
        above = state.select(F.col("id").alias("via"), F.col("up").alias("further"), F.col("inside").alias("found"))
        moved = moving.join(above, F.col("up") == F.col("via"), "left")
        moved = _round(moved.select("id", F.col("further").alias("up"), F.coalesce("found", F.lit(False)).alias("inside")))
        state = done.unionByName(moved)
        _, live = _sizes(moved, pending)
        done, moving = done.unionByName(moved.where(~pending)), moved.where(pending)
    return state.where("inside").select(F.col("id").alias("key"))


def paths_from(nodes: DataFrame, id_col: str, next_col: str, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node that the ``starts`` (``key``) reach by following ``next_col``.

    A walk stops at a null pointer, at one that names no node, or before a node
    it has reached already.  Returns ``paths(start, node, hop)``, the start itself
    at hop 0, and ``ends(start, length, end)``, where ``end`` is ``null``,
    ``missing`` or ``cycle``; a start that names no node has length 0.

    Round k shifts all paths by the stored jumps of 2^k links, so only the
    requested starts have paths, and each round works on one row for each node
    and on the answer so far.
    """
    links = nodes.select(F.col(id_col).alias("id"), F.col(next_col).alias("next"))
    ids = links.select(F.col("id").alias("known"))
    links = _round(links.join(ids, F.col("next") == F.col("known"), "left"))
    jumps = links.where(F.col("known").isNotNull()).select("id", "next")
    starts = starts.select(F.col("key").alias("start")).where(F.col("start").isNotNull()).distinct()
    paths = _round(
        starts.join(links, F.col("start") == F.col("id"), "left_semi").select("start", F.col("start").alias("node"), F.lit(0).alias("hop"))
    )
    step = 1
    while True:
        ahead = paths.join(jumps, F.col("node") == F.col("id")).select("start", F.col("next").alias("node"), (F.col("hop") + step).alias("hop"))
        new = ahead.groupBy("start", "node").agg(F.min("hop").alias("hop")).join(paths, ["start", "node"], "left_anti")
        new = _round(new)
        if new.isEmpty():
            break
        paths = paths.unionByName(new)
        further = jumps.select(F.col("id").alias("via"), F.col("next").alias("after"))
        jumps = _round(jumps.join(further, F.col("next") == F.col("via")).select("id", F.col("after").alias("next")))
        step *= 2
    last = paths.groupBy("start").agg(F.max(F.struct("hop", "node")).alias("last"))
    how = F.when(F.col("next").isNull(), F.lit(NULL_END)).when(F.col("known").isNull(), F.lit(MISSING_END)).otherwise(F.lit(CYCLE))
    ends = last.join(links, F.col("last.node") == F.col("id")).select("start", (F.col("last.hop") + 1).alias("length"), how.alias("end"))
    ends = starts.join(ends, "start", "left").select(
        "start", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("end", F.lit(MISSING_END)).alias("end")
    )
    return paths, ends


NULL_END, MISSING_END = "null", "missing"


def functional_paths(nodes: DataFrame, id_col: str, next_col: str) -> tuple[DataFrame, DataFrame]:
    """Every node reached from every node by following ``next_col``.

    The walk from a start stops at a null pointer, at a pointer naming no
    node, or before a node it already reached.  Returns ``paths(start, node,
    hop)`` with one row per distinct node reached (the start itself at hop 0)
    and ``ends(start, end, length)`` where ``end`` is ``null``, ``missing`` or
    ``cycle`` and ``length`` counts the nodes reached.

    Round k extends each unfinished start by the path of the node 2^k hops
    ahead, so a chain of length L needs about log2(L) rounds.  Both the paths
    found so far (kind ``p``) and each start's jump target (kind ``e``) live
    in one state frame, so a round is computed and written by a single job.
    """
    n = nodes.select(F.col(id_col).alias("start"), F.col(next_col).alias("nxt"))
    ids = n.select(F.col("start").alias("tid"))
    ends = n.join(ids, F.col("nxt") == F.col("tid"), "left").select(
        "start",
        F.when(F.col("tid").isNotNull(), F.col("nxt")).alias("tgt"),
        F.when(F.col("nxt").isNull(), F.lit(NULL_END))
        .when(F.col("tid").isNull(), F.lit(MISSING_END))
        .alias("status"),
    )
    paths = n.select("start", F.col("start").alias("node"), F.lit(0).alias("hop"))
    state = _round(_as_state(paths, ends))
    pending = (F.col("kind") == "e") & F.col("status").isNull()
    _, live = _sizes(state, pending)
    step = 1
    while live > 0:
        paths = state.where(F.col("kind") == "p").select("start", "node", "hop")
        ends = state.where(F.col("kind") == "e").select("start", "tgt", "status")
        moving = ends.where(F.col("status").isNull())
        # A start whose next jump lands on a node it already reached is in a cycle.
        looped = moving.join(
            paths.select(F.col("start").alias("s2"), F.col("node").alias("n2")),
            (F.col("start") == F.col("s2")) & (F.col("tgt") == F.col("n2")),
            "left_semi",
        ).select("start", F.lit(True).alias("looped"))
        ahead = ends.select(F.col("start").alias("t"), F.col("tgt").alias("t_tgt"), F.col("status").alias("t_status"))
        moved = (
            moving.join(ahead, F.col("tgt") == F.col("t"))
            .join(looped, "start", "left")
            .select(
                "start",
                F.when(F.col("looped").isNull(), F.col("t_tgt")).alias("tgt"),
                F.when(F.col("looped").isNotNull(), F.lit(CYCLE)).otherwise(F.col("t_status")).alias("status"),
            )
        )
        added = moving.join(
            paths.select(F.col("start").alias("t"), "node", "hop"), F.col("tgt") == F.col("t")
        ).select("start", "node", (F.col("hop") + F.lit(step)).alias("hop"))
        new_paths = paths.unionByName(added).groupBy("start", "node").agg(F.min("hop").alias("hop"))
        new_ends = ends.where(F.col("status").isNotNull()).unionByName(moved)
        state = _round(_as_state(new_paths, new_ends))
        _, live = _sizes(state, pending)
        step *= 2
    paths = state.where(F.col("kind") == "p").select("start", "node", F.col("hop").cast("int").alias("hop"))
    ends = state.where(F.col("kind") == "e").select("start", F.col("status").alias("end"))
    lengths = paths.groupBy("start").agg(F.count(F.lit(1)).cast("int").alias("length"))
    return paths, ends.join(lengths, "start")


def _as_state(paths: DataFrame, ends: DataFrame) -> DataFrame:
    """Paths and ends in one frame of at most ``spark.sql.shuffle.partitions`` partitions.

    A union's partitions are those of its inputs added up, so without the
    coalesce every round would multiply the task count of the next.
    """
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.select(
        F.lit("p").alias("kind"), "start", "node", F.col("hop").cast("long").alias("hop"),
        F.lit(None).cast("string").alias("tgt"), F.lit(None).cast("string").alias("status"),
    ).unionByName(
        ends.select(
            F.lit("e").alias("kind"), "start", F.lit(None).cast("string").alias("node"),
            F.lit(None).cast("long").alias("hop"), "tgt", "status",
        )
    ).coalesce(parts)
