"""A trie of all conversation prefixes with subtree totals, built by van Emde Boas recursion.

Conversations are cut at half depth again and again. Each cut names the prefixes above it; the upper trie keeps its
root and each lower forest gets the name of its prefix as root. Upper and lower pieces have the same height, so one
round over a table of pieces handles all of them, and the number of rounds is the logarithm of the longest
conversation. Totals are grafted upward along the same cuts: each upper piece gets what the pieces below it hold.

Every row stands for one turn or one piece, so no task ever holds a whole conversation, and texts are replaced by
digests before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.texts import cut_lineage

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def ordered_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` with their ``position`` in the conversation, from 1: by ``turn`` (null first), then by ``ties``.

    Rows are dealt out by ranges of ``conv_id`` and ``turn``, so a very long conversation is spread over many tasks.
    The order is stored, so a repeated task can't renumber anything.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", *ties)]
    sorted_turns = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order)
    numbered = cut_lineage(sorted_turns.withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}))
    earlier = Window.partitionBy("conv_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy("conv_id", "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    parts = parts.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    position = F.col("__before") + F.col("__at") - F.col("__first") + 1
    return numbered.join(parts, ["conv_id", "__part"]).withColumn("position", position).select(*turns.columns, "position")


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _piece(size: int) -> Column:
    """Where the piece of ``size`` turns that holds a depth begins."""
    return (F.col("depth") - F.col("depth") % size).alias("depth")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def name_prefixes(turns: DataFrame, conversations: DataFrame, height: int) -> DataFrame:
    """``conv_id``, ``depth``, ``name`` for every prefix of every conversation; equal prefixes have equal names.

    ``turns`` has the ``digest`` of the turn after each ``depth``; ``height`` is a power of two above all depths.
    """
    pieces, size = {1: turns.select("conv_id", "depth", "digest")}, 1
    while size < height // 2:
        halves = pieces[size].groupBy("conv_id", _piece(2 * size)).agg(
            F.min_by("digest", "depth").alias("upper"), F.max_by("digest", "depth").alias("lower"), F.count("*").alias("n"))
        size *= 2
        pieces[size] = cut_lineage(halves.where("n = 2").select("conv_id", "depth", _digest("upper", "lower").alias("digest")))
    named = [conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"))]
    while size >= 1:
        cuts = _union(named).join(pieces[size], ["conv_id", "depth"])
        named.append(cut_lineage(cuts.select("conv_id", (F.col("depth") + size).alias("depth"), _digest("name", "digest").alias("name"))))
        size //= 2
    return _union(named)


def totals_below(values: DataFrame, height: int) -> DataFrame:
    """``values`` (``conv_id``, ``depth``, ``saved``, ``leaves``) summed over each depth and all below it."""
    sums, size = {1: values}, 1
    while size < height // 2:
        larger = sums[size].groupBy("conv_id", _piece(2 * size)).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
        size *= 2
        sums[size] = cut_lineage(larger)
    none = F.lit(0).cast("long")
    below = values.where("depth = 0").select("conv_id", "depth", none.alias("saved_below"), none.alias("leaves_below"))
    while size >= 1:
        lower = sums[size].where(F.col("depth") % (2 * size) == size).withColumn("depth", F.col("depth") - size)
        both = below.join(lower, ["conv_id", "depth"], "left")
        upper = F.struct("depth", (F.col("saved_below") + F.coalesce("saved", none)).alias("saved_below"),
                         (F.col("leaves_below") + F.coalesce("leaves", none)).alias("leaves_below"))
        under = F.struct((F.col("depth") + size).alias("depth"), "saved_below", "leaves_below")
        split = F.when(F.col("saved").isNull(), F.array(upper)).otherwise(F.array(upper, under))
        below = cut_lineage(both.select("conv_id", F.inline(split)))
        size //= 2
    return values.join(below, ["conv_id", "depth"]).select(
        "conv_id", "depth", (F.col("saved") + F.col("saved_below")).alias("saved"),
        (F.col("leaves") + F.col("leaves_below")).alias("leaves"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by name and id: one row per name and batch, with the ids joined by commas."""
    for batch in batches:
        rows: list[tuple[bytes, int, list[str]]] = []
        for name, conv_id in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            if not rows or rows[-1][0] != name:
                rows.append((name, conv_id, []))
            rows[-1][2].append(str(conv_id))
        columns = [[r[0] for r in rows], [r[1] for r in rows], [",".join(r[2]) for r in rows]]
        kinds = (pa.binary(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["name", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by name and first id: the SHA-256 of each name's ids, fed to the hash piece by piece."""
    current, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch[0].to_pylist(), batch[2].to_pylist()):
            if name != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = name, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["name", "ends_sha256"])


def id_digests(members: DataFrame) -> DataFrame:
    """``name``, ``ends_sha256``: the hash of each name's ascending ``conv_id`` joined by commas.

    Ids are joined where they lie after a range sort, so of a name with very many members a single task only
    sees a few long strings, one after another.
    """
    ranges = members.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    joined = ranges.mapInArrow(_join_ids, "name binary, first long, ids string")
    return joined.repartition("name").sortWithinPartitions("name", "first").mapInArrow(_hash_ids, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``: the smallest conversation that begins so; ``depth``: the number of turns, 0 for the root;
    ``parent_conv_id``: ``conv_id`` of the sequence without its last turn; ``n_convs``: conversations that begin so;
    ``n_children`` and ``n_leaves``: sequences one turn longer, and those that none continues, itself included;
    ``saved_tokens``: UTF-8 bytes of text that needn't be processed again below and at this node, when each
    shared prefix is processed once; ``ends_sha256``: hash of the comma-joined ids of the conversations that end here.

    Turns go by ``turn`` (null first); equal ones by role and then by a digest of the text. A null role or text is
    empty, and equal rows are separate turns. Rows without ``conv_id`` are left out. ``conversations`` adds those
    that have no turns; they end at the root. Without any conversation there is no row. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digested = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        _digest(F.md5(role), F.md5(text)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    digested = ordered_turns(digested, ["role", "digest"])
    digested = cut_lineage(digested.select("conv_id", (F.col("position") - 1).alias("depth"), "digest", "n_bytes"))
    everyone = digested.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    everyone = cut_lineage(everyone.distinct())
    longest = digested.agg(F.max("depth") + 1).first()[0] or 0
    height = max(2, 1 << longest.bit_length())
    paths = name_prefixes(digested, everyone, height)

    nodes = paths.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    last_turn = digested.select("conv_id", (F.col("depth") + 1).alias("depth"), "n_bytes")
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    # The smallest member of a node passes through its parent too, so both lookups are by conversation and depth.
    nodes = cut_lineage(nodes.join(last_turn, ["conv_id", "depth"], "left").join(above, ["conv_id", "depth"], "left"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")))

    # What a node holds is kept by its smallest member; other conversations add nothing.
    owners = nodes.select("conv_id").distinct()
    held = nodes.select("conv_id", "depth", F.coalesce((F.col("n_convs") - 1) * F.col("n_bytes"), F.lit(0)).alias("saved"),
                        (F.col("n_children") == 0).cast("long").alias("leaves"))
    none = F.lit(0).cast("long")
    owned = cut_lineage(paths.join(owners, "conv_id", "left_semi").join(held, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "name", F.coalesce("saved", none).alias("saved"), F.coalesce("leaves", none).alias("leaves")))
    below = totals_below(owned.drop("name"), height)
    totals = owned.select("conv_id", "depth", "name").join(below, ["conv_id", "depth"]).groupBy("name").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    lengths = paths.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "name").join(id_digests(lengths), "name", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
