"""Links documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more, exactly.

Documents with equal sets form one class, and only one of a class goes on.
Bounds that follow from the sizes then leave few documents: a linked text has
most of its shingles in common with another, and also one of its rarest ones.
What shares a rare shingle is brought into one block, where the sparse product
of the documents' shingle sets gives the overlaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .corpus import PACKED, mixed, pack, read, unpack, utf8
from .graph import connected_components

WORDS = 5

#: Two sets link if this many hundredths of their union are in both.
PERCENT = 80

STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of short texts that are hashed together.
STRETCH = 1 << 16

#: Each byte with A-Z in lower case, and whether it is a blank.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])

#: A shingle and the class of the document that has it.
SHARED = np.dtype([("shingle", "<u8"), ("owner", "<i8")])
#: A shingle, the document that has it, and the size of the document's set.
HELD = np.dtype([("shingle", "<u8"), ("doc", "<i8"), ("size", "<i8")])
#: A document's shared shingle, how many have it, and the first that has it.
RANKED = np.dtype([("doc", "<i8"), ("size", "<i8"), ("count", "<i8"), ("shingle", "<u8"), ("first", "<i8")])


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as long as needed."""

    def __init__(self, base: int = 0xD6E8FEB86659FD93):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(size, 2 * len(self.up))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, self.base)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, self.inverse)], dtype=np.uint64)

    def sums(self, text: np.ndarray) -> np.ndarray:
        """Running sums from which ``digest`` has the hash of any part of the text."""
        self.reach(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.up[: len(text)], out=sums[1:])
        return sums

    def digest(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.down[start])


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash of each word between blanks, with A-Z in lower case, and how many words each text has.

    ``data`` has the bytes of all texts, ``offsets`` where each starts and ends.
    Texts are taken together up to ``STRETCH`` bytes, which costs far less than
    one by one and still fits the processor's cache. Each stretch gives one pair.
    """
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STRETCH, "right")) - 1)
        text = FOLDED[data[offsets[first] : offsets[last]]]
        starts = offsets[first : last + 1] - offsets[first]
        solid = np.r_[False, ~BLANK[text], False]
        # Words also begin and end where a text does.
        begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        edges = starts[(starts > 0) & (starts < len(text))]
        begins[edges], ends[edges - 1] = solid[edges + 1], solid[edges]
        begins = np.flatnonzero(begins)
        yield powers.digest(powers.sums(text), begins, np.flatnonzero(ends) + 1), np.diff(np.searchsorted(begins, starts))
        first = last


def shingle_sets(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; with fewer words, of all of them as one."""

    def joined(words: np.ndarray, width: int) -> np.ndarray:
        last = max(len(words) - width + 1, 0)
        found = words[:last]
        for k in range(1, width):
            found = found * STEP + words[k : k + last]
        return mixed(found)

    for words, number in word_hashes(data, offsets, powers):
        whole = joined(words, WORDS)
        for end, n in zip(np.cumsum(number).tolist(), number.tolist(), strict=True):
            found = whole[end - n : end - WORDS + 1] if n >= WORDS else joined(words[end - n : end], max(n, 1))
            found = np.sort(found)
            yield found[differs(found)]


def differs(values: np.ndarray) -> np.ndarray:
    """Marks the values that aren't equal to the one before."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def distinct(records: np.ndarray) -> np.ndarray:
    """The different records of a structured array, sorted by their fields.

    The other fields are only looked at where the first one repeats.
    """
    first, *others = records.dtype.names
    records = records[np.argsort(records[first])]
    new = differs(records[first])
    again = np.flatnonzero(~new | ~np.r_[new[1:], True])
    repeated = records[again]
    records[again] = repeated[np.lexsort([repeated[name] for name in (*reversed(others), first)])]
    return records[differs(records)]


def least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """How many shingles of a set of this size any linked set must have, at least."""
    return -(-PERCENT * size // 100)


def spare(size: np.ndarray | int) -> np.ndarray | int:
    """How many common shingles are sure to be among the first ones that ``prefix`` counts."""
    return np.maximum(size // 10, 1)


def prefix(size: np.ndarray | int) -> np.ndarray | int:
    return np.minimum(size - least_overlap(size) + spare(size), size)


def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The shingle set of each row's text; the text is the second column."""
    powers = Powers()
    for batch in batches:
        yield batch, list(shingle_sets(*utf8(batch.column(1)), powers))


def set_key(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def owner(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


def set_classes(docs: DataFrame) -> DataFrame:
    """Size and key of each document's set: equal sets have equal keys, and an empty one has none."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in sets(batches):
            keys = [set_key(s) if len(s) else None for s in found]
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                    "key": pa.array(keys, pa.binary()),
                    "owner": pa.array([None if k is None else owner(k) for k in keys], pa.int64()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, key binary, owner long")


def buckets_for(rows: int, rows_per_bucket: int = 1_000) -> int:
    return max(16, rows // rows_per_bucket)


def in_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def common_owners(docs: DataFrame, buckets: int) -> DataFrame:
    """How many of its first shingles each class shares with another: owner, shared.

    The first shingles are those with the smallest hashes, so that linked
    documents have common ones among them.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in sets(batches):
            known: dict[int, np.ndarray] = {owner(set_key(s)): s[: prefix(len(s))] for s in found if len(s)}
            records = np.zeros(sum(map(len, known.values())), SHARED)
            if len(records):
                records["shingle"] = np.concatenate(list(known.values()))
                records["owner"] = np.repeat(np.fromiter(known, np.int64), [len(s) for s in known.values()])
            yield pack(in_bucket(mixed(records["shingle"]), buckets), records)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        records = distinct(unpack(rows["data"], SHARED))
        same = records["shingle"][1:] == records["shingle"][:-1]
        owners, shared = np.unique(records["owner"][np.r_[same, False] | np.r_[False, same]], return_counts=True)
        return pd.DataFrame({"owner": owners, "shared": shared})

    packed = docs.select("doc_id", "text").mapInArrow(emit, PACKED)
    counts = packed.groupBy("bucket").applyInPandas(count, "owner long, shared long")
    return counts.groupBy("owner").agg(F.sum("shared").alias("shared"))


def rare_links(held: DataFrame, buckets: int) -> DataFrame:
    """Ties each document to the first one with the same rare shingle: a, b, shared.

    ``held`` has ``doc_id`` and its sorted ``shingles``. Rare shingles of a
    document are the ones that fewest others have, as many as a linked document
    can lack and one more, so linked documents have one of them in common.
    Each document that shares any shingle is also tied to itself. ``shared``
    counts its shingles that others have.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(x) // 8 for x in batch.column(1).to_pylist()]
            records = np.zeros(sum(sizes), HELD)
            records["shingle"] = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8")
            records["doc"] = np.repeat(np.asarray(batch.column(0)), sizes)
            records["size"] = np.repeat(sizes, sizes)
            yield pack(in_bucket(mixed(records["shingle"]), buckets), records)

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        records = distinct(unpack(rows["data"], HELD))
        new = np.r_[True, records["shingle"][1:] != records["shingle"][:-1]] if len(records) else np.zeros(0, bool)
        group = np.cumsum(new) - 1
        count = np.bincount(group) if len(group) else np.zeros(0, np.int64)
        many = count[group] > 1
        out = np.zeros(many.sum(), RANKED)
        for name in HELD.names:
            out[name] = records[name][many]
        out["count"] = count[group][many]
        out["first"] = records["doc"][new][group][many]
        return pack(in_bucket(mixed(out["doc"].astype(np.uint64)), buckets), out).to_pandas()

    def tie(rows: pd.DataFrame) -> pd.DataFrame:
        records = unpack(rows["data"], RANKED)
        records = records[np.lexsort((records["shingle"], records["count"], records["doc"]))]
        starts = np.flatnonzero(np.r_[True, records["doc"][1:] != records["doc"][:-1]]) if len(records) else []
        shared = np.diff(np.r_[starts, len(records)]).astype(np.int64)
        place = np.arange(len(records)) - np.repeat(starts, shared)
        alone = records["size"] - np.repeat(shared, shared)  # shingles of nobody else come first
        near = alone + place < records["size"] - least_overlap(records["size"]) + 1
        ties = pd.DataFrame({"a": records["doc"], "b": records["first"], "shared": np.repeat(shared, shared)})
        own = ties.iloc[starts].assign(b=records["doc"][starts])
        return pd.concat([own, ties[near]]).drop_duplicates()

    ranked = held.select("doc_id", "shingles").mapInArrow(emit, PACKED).groupBy("bucket").applyInPandas(rank, PACKED)
    return ranked.groupBy("bucket").applyInPandas(tie, "a long, b long, shared long")


def linked_groups(
    docs: np.ndarray, found: list[np.ndarray], asks: np.ndarray, side: np.ndarray | None = None
) -> np.ndarray:
    """The smallest document that each one reaches by links within a block.

    Each step multiplies the row of one document with the block's shingle
    matrix, which gives its overlap with all others. Only documents marked in
    ``asks`` get a step, until those left are all in one group. The others are
    known to be linked, so they are that group from the start. With ``side``
    (true or false for each document), links within a side needn't be found,
    and it is enough that all documents of one side had a step.
    """
    sizes = np.array([len(s) for s in found])
    columns = np.unique(np.concatenate(found), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)]
    group, left = np.arange(len(docs)), asks.copy()
    known = np.flatnonzero(~asks)
    group[known] = known[:1]
    while left.any():
        names, counts = np.unique(group, return_counts=True)
        main = group[known[0]] if len(known) else names[counts.argmax()]
        choices = [left & (group != main)]
        if side is not None:
            choices += [left & side, left & ~side]
        open_ = np.flatnonzero(min(choices, key=np.count_nonzero))
        if not len(open_):
            break
        x = open_[0]
        left[x] = False
        row = np.zeros(columns.max() + 1, np.int64)
        row[columns[starts[x] : starts[x + 1]]] = 1
        overlap = np.add.reduceat(row[columns], starts[:-1])
        linked = 100 * overlap >= PERCENT * (sizes + sizes[x] - overlap)
        group[np.isin(group, group[linked])] = group[x]
    least = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs)
    return least[group]


def pairs_of_parts(rows: DataFrame, part_docs: int) -> DataFrame:
    """Deals the documents of large blocks to pairs of parts: component, one, two, part, doc_id, shingles, near.

    ``rows`` has ``component``, ``doc_id``, ``shingles``, ``shared`` and
    ``near``. A part has about ``part_docs`` documents with similar numbers of
    shingles and of shared ones. Two documents have at most the smaller number
    of shared shingles in common, so pairs of parts in which that is too few
    for any link are left out, as are pairs of parts that are ``near``.
    """
    size = F.length("shingles") / 8
    steps = [F.floor(F.log(1.05, size)).alias("size_step"), F.floor(20 * F.col("shared") / size).alias("shared_step")]
    rows = rows.select("*", size.alias("size"), *steps)
    kind = ["component", "near", "size_step", "shared_step"]
    before = Window.partitionBy("component", "near").orderBy("size_step", "shared_step").rowsBetween(Window.unboundedPreceding, -1)
    kinds = rows.groupBy(kind).agg(F.count("*").alias("n"))
    kinds = kinds.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    place = F.col("before") + F.pmod(F.xxhash64("doc_id"), F.col("n"))
    number = F.floor(place / part_docs) * 2 + F.col("near").cast("int")
    dealt = rows.join(kinds, kind).select("component", number.alias("part"), "near", "doc_id", "shingles", "size", "shared")
    parts = dealt.groupBy("component", "part", "near").agg(F.min("size").alias("least"), F.max("shared").alias("most"))
    one, two = (parts.select("component", *(F.col(c).alias(f"{c}_{k}") for c in parts.columns[1:])) for k in (1, 2))
    most = F.least("most_1", "most_2")
    possible = 100 * most >= PERCENT * (F.col("least_1") + F.col("least_2") - most)
    ordered = ~F.col("near_1") & (F.col("near_2") | (F.col("part_1") <= F.col("part_2")))
    pairs = one.join(two, "component").where(ordered & possible)
    pairs = pairs.select("component", F.col("part_1").alias("one"), F.col("part_2").alias("two"))
    visits = pairs.select("*", F.explode(F.array_distinct(F.array("one", "two"))).alias("part"))
    return dealt.join(visits, ["component", "part"]).select("component", "one", "two", "part", "doc_id", "shingles", "near")


def link_blocks(held: DataFrame, blocks: DataFrame, shared: DataFrame, block_docs: int) -> DataFrame:
    """Links documents within their blocks: a, b, where b is the smallest one that a reaches.

    ``held`` has ``doc_id`` and ``shingles``, ``blocks`` has ``node`` and
    ``component``, ``shared`` has ``node`` and ``shared``. Blocks of at most
    ``block_docs`` documents are settled by one task. In a larger one, all
    documents are first compared with its smallest; those that it doesn't link
    then meet all others in pairs of parts, so no task holds more than two parts.
    """
    sized = blocks.join(blocks.groupBy("component").agg(F.count("*").alias("members")), "component").join(shared, "node")
    rows = stage(held.join(sized, held["doc_id"] == sized["node"]).drop("node"), "jaccard-blocks")
    small = rows.where(F.col("members") <= block_docs).select("component", "doc_id", "shingles")
    large = rows.where(F.col("members") > block_docs)
    heart = large.where("doc_id = component").select("component", F.col("shingles").alias("heart"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("shingles").to_pylist(), batch.column("heart").to_pylist(), strict=True)
            near = []
            for x, y in pairs:
                x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield pa.record_batch([*batch.columns[:-1], pa.array(near, pa.bool_())], names=[*batch.schema.names[:-1], "near"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, block in rows.groupby("component", sort=False):
            docs = block["doc_id"].to_numpy()
            found = [np.frombuffer(x, "<u8") for x in block["shingles"]]
            out.append(pd.DataFrame({"a": docs, "b": linked_groups(docs, found, np.ones(len(docs), bool))}))
        return pd.concat(out)

    def link_pair(rows: pd.DataFrame) -> pd.DataFrame:
        docs, near = rows["doc_id"].to_numpy(), rows["near"].to_numpy(bool)
        found = [np.frombuffer(x, "<u8") for x in rows["shingles"]]
        first = (rows["part"] == rows["one"]).to_numpy()
        across = not first.all() and not near.any()
        ties = pd.DataFrame({"a": docs, "b": linked_groups(docs, found, ~near, first if across else None)})
        return ties[ties["a"] != ties["b"]]

    # Small blocks share a task's call; a pair of parts of a large one has its own.
    several = F.pmod(F.xxhash64("component"), F.greatest(F.lit(16), F.lit(4 * int(_partitions(held)))))
    done = small.groupBy(several.alias("call")).applyInPandas(link, "a long, b long")
    if large.limit(1).count() == 0:
        return done
    compared = large.join(heart, "component").select("component", "doc_id", "shingles", "shared", "heart")
    compared = compared.mapInArrow(compare, "component long, doc_id long, shingles binary, shared long, near boolean")
    compared = stage(compared, "jaccard-compared")
    parted = pairs_of_parts(compared, block_docs).groupBy("component", "one", "two").applyInPandas(link_pair, "a long, b long")
    hearts = compared.where("near").select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    merged = connected_components(parted.union(hearts))
    return done.union(merged.select("node", "component"))


def _partitions(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.shuffle.partitions")


def link_near_duplicates(docs: DataFrame, block_docs: int = 4_000) -> DataFrame:
    """Groups near duplicates: doc_id, n_shingles, component_id.

    ``docs`` has ``doc_id`` (a whole number) and ``text``. Words are what
    stands between blanks, with A-Z in lower case. ``component_id`` is the
    smallest id that a document reaches by links, itself included. Texts that
    are null or have no word have an empty set and no links. Rows without an id
    keep their size, and get the component of equal texts if there are any.
    Each row gives one, also where ids repeat. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stage(set_classes(docs), "jaccard-sets")
    classes = described.where("doc_id is not null and key is not null").groupBy("key", "owner").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n")
    )
    buckets = buckets_for(described.count())
    enough = F.greatest(F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10), F.lit(1))
    likely = classes.join(common_owners(docs.where("doc_id is not null"), buckets), "owner").where(F.col("shared") >= enough)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in sets(batches):
            right = [len(s) > 0 and set_key(s) == k for s, k in zip(found, batch.column(2).to_pylist(), strict=True)]
            rows = pa.record_batch({"doc_id": batch.column(0), "shingles": pa.array([s.tobytes() for s in found], pa.binary())})
            yield rows.filter(pa.array(right, pa.bool_()))

    texts = docs.join(likely.select("doc_id", "key"), "doc_id").select("doc_id", "text", "key")
    held = stage(texts.mapInArrow(keep, "doc_id long, shingles binary"), "jaccard-held")
    ties = stage(rare_links(held, buckets), "jaccard-ties")
    shared = ties.where("a = b").select(F.col("a").alias("node"), "shared").distinct()
    links = link_blocks(held, connected_components(ties.select("a", "b")), shared, block_docs)
    links = links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("least"))
    found = classes.join(links, "doc_id").select("key", "least")
    return (
        described.join(found, "key", "left")
        .join(classes.select("key", F.col("doc_id").alias("first")), "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("least", "first", "doc_id").alias("component_id"))
    )


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return link_near_duplicates(read(spark, tables, "documents"))
