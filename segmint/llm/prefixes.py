"""Arranges conversations by their common beginnings, as a trie.

A node of the trie is a distinct sequence of first turns, and its members are
the conversations that begin with it. Most conversations share only their
first turns, if any. A count-min sketch over digests of all beginnings proves
which of them occur once: those nodes are complete within their conversation.
Only beginnings that the sketch can't rule out are grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_with_default
from ..sources.sinks import stage

#: The sketch has two rows of cells and is kept in slices.
ROWS, SLICE_BITS = 2, 16
NO_END = hashlib.sha256(b"").hexdigest()


def beginnings(keys: Column, chars: Column) -> Column:
    """Digests and lengths of the first 0, 1, 2, ... turns, from the digest and length of each turn."""
    kind = pa.struct([("keys", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64()))])

    @F.arrow_udf("keys array<binary>, chars array<long>")
    def chain(keys: pa.Array, chars: pa.Array) -> pa.Array:
        digests, lengths = [], []
        for turns, sizes in zip(keys.to_pylist(), chars.to_pylist(), strict=True):
            own = [bytes(16)]
            for turn in turns:
                own.append(xxhash.xxh3_128_digest(own[-1] + turn))
            digests.append(own)
            lengths.append([0, *accumulate(sizes)])
        return pa.StructArray.from_arrays([pa.array(digests, kind[0].type), pa.array(lengths, kind[1].type)], fields=list(kind))

    return chain(keys, chars)


def digest_chats(turns: DataFrame, chats: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``keys`` of its beginnings and ``chars``, the length of each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = F.unhex(F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8")))
    turn = F.struct("turn", own.alias("key"), F.length(text).cast("long").alias("chars"))
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    nothing = F.lit(None).cast(known.schema["turn"].dataType).alias("turn")
    others = chats.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), nothing)
    rows = known.unionByName(others).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", beginnings(F.col("turns.key"), F.col("turns.chars")).alias("all")).select("conv_id", "all.*")


def cells(keys: pa.Array, bits: int) -> np.ndarray:
    """The cell of each key in each row of the sketch."""
    halves = np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, ROWS)
    return ((halves >> np.uint64(64 - bits)) + (np.arange(ROWS, dtype=np.uint64) << np.uint64(bits))).astype(np.int64)


def repeated_cells(chats: DataFrame, bits: int) -> np.ndarray:
    """The count-min sketch of all beginnings, as far as it matters: whether a cell counts more than one."""
    kind, width = "slice int, once binary, more binary", 1 << SLICE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(cells(batch.column(0).flatten(), bits), return_counts=True)
            edges = np.r_[0, np.flatnonzero(np.diff(found >> SLICE_BITS)) + 1, len(found)]
            rows = [(found[a:b], counts[a:b] > 1) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
            places = [((f & (width - 1)).astype("<u2"), more) for f, more in rows]
            yield pa.record_batch(
                [
                    pa.array([int(f[0]) >> SLICE_BITS for f, _ in rows], pa.int32()),
                    pa.array([p[~more].tobytes() for p, more in places], pa.binary()),
                    pa.array([p[more].tobytes() for p, more in places], pa.binary()),
                ],
                names=["slice", "once", "more"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                counts = slices.setdefault(row["slice"], np.zeros(width, np.uint8))
                once = np.frombuffer(row["once"], "<u2")
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[np.frombuffer(row["more"], "<u2")] = 2
        packed = [np.packbits(counts > 1).tobytes() for counts in slices.values()]
        yield pa.record_batch([pa.array(list(slices), pa.int32()), pa.array(packed, pa.binary())], names=["slice", "bits"])

    merged = chats.select("keys").mapInArrow(count, kind).repartition("slice").mapInArrow(merge, "slice int, bits binary")
    sketch = np.zeros((ROWS << bits) >> 3, np.uint8)
    for row in merged.collect():
        sketch[row["slice"] * width >> 3 : (row["slice"] + 1) * width >> 3] = np.frombuffer(row["bits"], np.uint8)
    return sketch


def maybe_shared(keys: Column, sketch: Broadcast[np.ndarray], bits: int) -> Column:
    """How many first keys of a conversation may occur in others, too; the rest surely doesn't."""

    @F.arrow_udf("int")
    def screen(rows: pa.Array) -> pa.Array:
        at = cells(rows.flatten(), bits)
        single = ~((sketch.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=1)
        starts = np.r_[0, np.cumsum(rows.value_lengths().to_numpy())]
        ones = np.r_[np.flatnonzero(single), len(single)]
        first = ones[np.searchsorted(ones, starts[:-1])]
        return pa.array(np.minimum(first, starts[1:]) - starts[:-1], pa.int32())

    return screen(keys)


def end_digests(ends: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Ranges of sorted ids are packed into texts in parallel; then the digest of
    a key reads its texts one by one, so no task holds all ids of a key.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
            edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            parts = [(keys[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "first", "ids"), p, strict=True)) for p in parts], packed)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] == key:
                    state.update(b"," + row["ids"].encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = row["key"], hashlib.sha256(row["ids"].encode())
            yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends"])
        if key is not None:
            yield pa.record_batch([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends"])

    packed = pa.schema([("key", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    sorted_ids = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = sorted_ids.mapInArrow(pack, "key binary, first long, ids string")
    return parts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends string")


def conversation_trie(turns: DataFrame, chats: DataFrame | None = None, sketch_bits: int = 25) -> DataFrame:
    """One row for each distinct sequence of first turns, down from the empty one at depth 0.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``;
    ``chats`` may list further ``conv_id``, of conversations without turns.
    Other columns are ignored. Turns are ordered by ``turn`` (null first), ties
    by a digest; repeated rows are turns of their own. Null roles and texts
    count as empty. Rows without ``conv_id`` are left out; without any
    conversation there is no node.

    Columns: ``conv_id`` (smallest member) and ``depth``, which together name
    the node; ``parent_conv_id`` (null at depth 0); ``n_convs`` (members);
    ``n_children``; ``n_leaves`` (childless nodes in the subtree);
    ``saved_tokens`` (characters that needn't be processed again if each node
    of the subtree is processed once); ``ends_sha256`` (digest of the sorted
    ids of members that end here).

    ``sketch_bits`` sets the size of the sketch (2 to its power cells a row).
    It should have more cells than there are turns; with fewer, more beginnings
    are grouped exactly, with the same result. A conversation is held in one
    row, with 24 bytes for each turn.
    """
    spark, bits = turns.sparkSession, max(sketch_bits, SLICE_BITS)
    chats = turns.limit(0) if chats is None else chats.select("conv_id").distinct()
    digests = stage(digest_chats(turns, chats), "chat-digests")
    sketch = spark.sparkContext.broadcast(repeated_cells(digests, bits))
    screened = digests.withColumn("shared", maybe_shared(F.col("keys"), sketch, bits)).withColumn("turns", F.size("keys") - 1)

    # The smallest member of each node that may be shared, and the first node that each conversation represents.
    first_keys = screened.select(
        "conv_id", "turns", F.posexplode(F.slice("keys", F.lit(1), F.col("shared"))).alias("depth", "key")
    )
    nodes = first_keys.groupBy("key").agg(
        F.min("conv_id").alias("smallest"),
        F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.count_if(F.col("depth") == F.col("turns")).alias("n_ends"),
    )
    nodes = stage(nodes, "shared-beginnings")
    owners = nodes.groupBy(F.col("smallest").alias("conv_id")).agg(
        F.min("depth").alias("owned"), F.max(F.col("n_ends") == F.col("n_convs")).alias("leaf")
    )
    # From depth "own" on, a conversation is the smallest member of its nodes; past its turns if it never is.
    tail = F.col("shared") <= F.col("turns")
    own = F.least(F.coalesce("owned", F.col("turns") + 1), F.col("shared"))
    placed = screened.join(owners, "conv_id", "left").withColumns(
        {"own": own, "leaf": (tail | F.coalesce("leaf", F.lit(False))).cast("long")}
    )
    # The node above the first own one belongs to another conversation; many may branch off at one node.
    placed = placed.withColumn("key", F.when((F.col("own") > 0) & (F.col("own") <= F.col("turns")), F.get("keys", F.col("own") - 1)))
    placed = placed.withColumn("key", F.coalesce("key", F.encode(F.col("conv_id").cast("string"), "UTF-8"))).drop("owned")
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    share = total / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    common = nodes.where(F.col("n_convs") > share).select("key")
    placed = stage(lookup_with_default(placed, nodes, "key", "smallest", None, common).drop("key"), "placed-chats")

    parent = F.when(F.col("depth") == 0, F.lit(None)).when(F.col("depth") == F.col("own"), F.col("smallest")).otherwise(F.col("conv_id"))
    saved = F.get("chars", F.col("own") - 1) - F.coalesce(F.get("chars", F.col("depth") - 1), F.lit(0))
    members = placed.select("*", F.posexplode(F.slice("keys", F.lit(1), F.col("shared"))).alias("depth", "key"))
    grouped = members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.max(F.when(F.col("depth") >= F.col("own"), parent)).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(F.col("depth").between(F.col("own") - 1, F.col("turns") - 1)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("own") > F.col("depth"), saved).otherwise(0)).alias("saved_tokens"),
    )
    ends = placed.where(~tail).select(F.element_at("keys", -1).alias("key"), F.col("conv_id").cast("long").alias("conv_id"))
    shared = grouped.join(end_digests(ends), "key", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_END)))
    last = F.col("depth") == F.col("turns")
    tails = placed.where(tail).withColumn("depth", F.explode(F.sequence("shared", "turns")))
    alone = tails.select(
        "conv_id",
        "depth",
        parent.alias("parent_conv_id"),
        F.lit(1).alias("n_convs"),
        F.when(last, 0).otherwise(1).alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(last, F.sha2(F.encode(F.col("conv_id").cast("string"), "UTF-8"), 256)).otherwise(F.lit(NO_END)).alias("ends_sha256"),
    )
    numbers = alone.columns[:-1]
    both = shared.select(alone.columns).unionByName(alone)
    return both.select(*[F.col(c).cast("long").alias(c) for c in numbers], "ends_sha256")

