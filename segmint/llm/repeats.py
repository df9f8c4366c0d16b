"""Removes long byte strings that occurred before, in the same document or in an earlier one.

A string of 100 bytes is judged by its anchor: the place in it whose short
string has the smallest hash. Equal strings have equal anchors, so all strings
with one anchor meet in one bucket. Neighbouring strings with a common anchor
form a phrase. Whole phrases that occurred before are settled by their hash.
The rest, phrases that differ but share an anchor, go into a run-length index:
the Burrows-Wheeler transform of a bucket's phrases, of which only the ends of
runs are kept as samples. Match lengths of all other places follow from them.
Where very many phrases share an anchor, as at the edges of a common passage,
their strings are dealt out and compared by their own hashes instead, so that
no index grows with the copies of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .corpus import PACKED, mixed, pack, read, unpack, utf8
from .jaccard import Powers, buckets_for, in_bucket

LENGTH = 100

#: Length of the short strings that anchors are chosen from.
GRAM = 32

#: In place of a bucket: the strings of this span are compared by their hashes.
BY_HASH = -1

#: A phrase: the strings of 100 bytes that start at ``start`` and the following places, ``width`` in all.
PHRASE = np.dtype(
    [("anchor", "<u8"), ("phrase", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("width", "<i4"), ("seen", "?")]
)
#: Starts of strings in a document; ``seen`` if all occurred before, else they need the index in ``bucket``.
STARTS = np.dtype([("doc", "<i8"), ("start", "<i8"), ("width", "<i4"), ("seen", "?"), ("bucket", "<i4")])
SPAN = np.dtype([("start", "<i8"), ("width", "<i4"), ("bucket", "<i4")])


def phrases(text: np.ndarray, powers: Powers) -> np.ndarray:
    """The phrases of a text; none if it is shorter than 100 bytes."""
    if len(text) < LENGTH:
        return np.zeros(0, PHRASE)
    sums = powers.sums(text)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * powers.down[: len(text) - GRAM + 1])
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    low, span, size = ranked, 1, LENGTH - GRAM + 1
    while span * 2 <= size:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if span < size:
        low = np.minimum(low[: len(low) - (size - span)], low[size - span :])
    starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    width = np.diff(np.r_[starts, len(low)])
    out = np.zeros(len(starts), PHRASE)
    out["anchor"] = grams[low[starts] & np.uint64(0xFFFFFFFF)]  # all 64 bits, so that unrelated phrases don't meet
    out["phrase"] = powers.digest(sums, starts, starts + width + LENGTH - 1)
    out["start"], out["width"] = starts, width
    return out


def earlier(records: np.ndarray) -> np.ndarray:
    """Sorts phrases by hash and place, and marks those that occurred before."""
    records = records[np.lexsort((records["start"], records["doc"], records["phrase"]))]
    if len(records):
        first = np.flatnonzero(np.r_[True, records["phrase"][1:] != records["phrase"][:-1]])
        first = np.repeat(first, np.diff(np.r_[first, len(records)]))
        same = (records["doc"] == records["doc"][first]) & (records["start"] == records["start"][first])
        records["seen"] |= ~same  # repeated rows of one document are no earlier text
    return records


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and the place of each suffix in it, by doubling the compared length."""
    n = len(text)
    padded = np.r_[text, np.zeros(8, np.uint8)]
    key = np.ndarray((n,), ">u8", padded.data, strides=(1,)).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    span = 8
    while True:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            return order, rank
        at = order[tied]
        head = rank[at]
        # Where both end within the compared length, the shorter suffix comes first.
        after = np.where(at + span < n, rank[np.minimum(at + span, n - 1)], n - 1 - at - span)
        again = np.lexsort((after, head))
        order[tied], head, after = at[again], head[again], after[again]
        new[tied] = np.r_[True, (head[1:] != head[:-1]) | (after[1:] != after[:-1])]
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        span *= 2


def common_length(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to 104."""
    padded = np.r_[text, np.zeros(LENGTH + 16, np.uint8)]
    words = np.ndarray((len(padded) - 7,), "<u8", padded.data, strides=(1,))
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for at in range(0, LENGTH, 8):
        differ = words[a[open_] + at] ^ words[b[open_] + at]
        low = differ & (~differ + np.uint64(1))  # the lowest bit in which they differ
        length[open_] = at + np.where(differ == 0, 8, np.searchsorted(BYTE_ENDS, low, side="right"))
        open_ = open_[differ == 0]
    return np.minimum(length, len(text) - np.maximum(a, b))


BYTE_ENDS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def run_samples(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places before the heads of the transform's runs, with the next smaller suffix and the common length.

    Where a suffix and the next smaller one follow the same byte, the suffixes
    one byte longer are neighbours as well. So only places where a run of equal
    bytes begins need a sample.
    """
    order, rank = suffix_order(text)
    before = np.where(order > 0, text[order - 1].astype(np.int16), -1)
    heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    places = order[heads] - 1
    places = np.sort(np.r_[places[places >= 0], len(text) - 1])
    places = places[np.r_[True, places[1:] != places[:-1]]]
    smaller = np.where(rank[places] > 0, order[rank[places] - 1], -1)
    length = np.zeros(len(places), np.int64)
    has = smaller >= 0
    length[has] = common_length(text, places[has], smaller[has])
    return places, smaller, length


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the ``starts`` (sorted) begin a string of 100 bytes that begins at an earlier one, too.

    Streams over all places: a place has the match of the next sample, longer
    by its distance. Places whose match is long enough form groups.
    """
    places, smaller, length = run_samples(text)
    at = np.arange(len(text))
    sample = np.repeat(np.arange(len(places)), np.diff(np.r_[-1, places]))
    distance = places[sample] - at
    group = np.where(length[sample] + distance >= LENGTH, smaller[sample] - distance, at)
    while True:
        further = group[group]
        if (further == group).all():
            break
        group = further
    first = np.full(len(text), len(text))
    first[group[starts[::-1]]] = starts[::-1]
    return first[group[starts]] != starts


def spans_by_document(docs: DataFrame, buckets: int, max_phrases: int) -> DataFrame:
    """For each document: ``seen``, the starts that occurred before, and ``open``, those still to be compared.

    The index compares them, or their hashes if over ``max_phrases`` phrases share the anchor.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            found = []
            for doc, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                found.append(phrases(data[a:b], powers))
                found[-1]["doc"] = doc
            records = earlier(np.concatenate(found)) if found else np.zeros(0, PHRASE)
            # What this batch settles needs no comparison, so copies don't pile up in one bucket.
            key = np.where(records["seen"], records["doc"].astype(np.uint64), records["anchor"])
            yield pack(in_bucket(mixed(key), buckets), records)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        records = unpack(rows["data"], PHRASE)
        done = records[records["seen"]]
        records = earlier(records[~records["seen"]])
        fresh = np.flatnonzero(~records["seen"])
        kinds = np.unique(np.rec.fromarrays([records["anchor"][fresh], records["phrase"][fresh]]))
        anchors, counts = np.unique(kinds["f0"], return_counts=True)
        lone = fresh[~np.isin(records["anchor"][fresh], anchors[counts > 1])]
        records = np.concatenate([done, np.delete(records, lone)])
        many = ~records["seen"] & np.isin(records["anchor"], anchors[counts > max_phrases])
        out = np.zeros(len(records), STARTS)
        for name in ("doc", "start", "width", "seen"):
            out[name] = records[name]
        out["bucket"] = np.where(many, BY_HASH, rows["bucket"].iloc[0])
        return pack(in_bucket(mixed(out["doc"].astype(np.uint64)), buckets), out).to_pandas()

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        records = np.unique(unpack(rows["data"], STARTS))
        ends = np.flatnonzero(np.r_[records["doc"][1:] != records["doc"][:-1], True]) + 1 if len(records) else []
        out, at = [], 0
        for end in ends:
            own, at = records[at:end], end
            spans = np.zeros(len(own), SPAN)
            for name in SPAN.names:
                spans[name] = own[name]
            out.append((own["doc"][0], spans[own["seen"]].tobytes(), spans[~own["seen"]].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "seen", "open"])

    packed = docs.mapInArrow(emit, PACKED).groupBy("bucket").applyInPandas(settle, PACKED)
    return packed.groupBy("bucket").applyInPandas(gather, "doc_id long, seen binary, open binary")


def hashed_spans(docs: DataFrame, buckets: int) -> DataFrame:
    """The starts of open strings outside the index that occurred before: doc_id, start, width."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            found = [np.zeros(0, PHRASE)]
            for row, blob in enumerate(batch.column(2).to_pylist()):
                own, text = np.frombuffer(blob, SPAN), data[offsets[row] : offsets[row + 1]]
                own = own[own["bucket"] == BY_HASH]
                if not len(own):
                    continue
                starts = np.concatenate([np.arange(a, a + n) for a, n in zip(own["start"], own["width"], strict=True)])
                starts = starts[starts + LENGTH <= len(text)]
                records = np.zeros(len(starts), PHRASE)
                records["phrase"] = powers.digest(powers.sums(text), starts, starts + LENGTH)
                records["doc"], records["start"], records["width"] = batch.column(0)[row].as_py(), starts, 1
                found.append(records)
            records = earlier(np.concatenate(found))
            key = np.where(records["seen"], records["doc"].astype(np.uint64), records["phrase"])
            yield pack(in_bucket(mixed(key), buckets), records)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        records = unpack(rows["data"], PHRASE)
        again = np.concatenate([records[records["seen"]], earlier(records[~records["seen"]])])
        again = again[again["seen"]]
        return pd.DataFrame({"doc_id": again["doc"], "start": again["start"], "width": again["width"].astype(np.int64)})

    packed = docs.mapInArrow(emit, PACKED)
    return packed.groupBy("bucket").applyInPandas(settle, "doc_id long, start long, width long")


def indexed_spans(docs: DataFrame, spans: DataFrame, buckets: int) -> DataFrame:
    """For each document, the open starts that turn out to have occurred before: doc_id, indexed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            view, out = memoryview(data), []
            for row, blob in enumerate(batch.column(2).to_pylist()):
                doc, at, end = batch.column(0)[row].as_py(), int(offsets[row]), int(offsets[row + 1])
                for start, width, bucket in np.frombuffer(blob, SPAN).tolist():
                    if bucket != BY_HASH and at + start + width + LENGTH - 1 <= end:
                        out.append((bucket, doc, start, bytes(view[at + start : at + start + width + LENGTH - 1])))
            yield pa.record_batch(
                [pa.array(list(x), t) for x, t in zip(zip(*out, strict=True) if out else [()] * 4, CUT, strict=True)],
                names=["bucket", "doc_id", "start", "phrase"],
            )

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
        sizes = rows["phrase"].map(len).to_numpy()
        text = np.frombuffer(b"".join(rows["phrase"]), np.uint8)
        width, begin = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        inside = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        again = repeated_starts(text, np.repeat(begin, width) + inside)
        doc, start = np.repeat(rows["doc_id"].to_numpy(), width)[again], (np.repeat(rows["start"], width) + inside).to_numpy()[again]
        # Neighbouring starts of one document become one span.
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]) if len(doc) else []
        return pd.DataFrame({"doc_id": doc[new], "start": start[new], "width": np.diff(np.r_[new, len(doc)]).astype(np.int64)})

    wanted = spans.where(F.length("open") > 0).select("doc_id", "open")
    wanted = docs.join(wanted, "doc_id")
    pieces = wanted.mapInArrow(cut, "bucket int, doc_id long, start long, phrase binary")
    found = pieces.groupBy("bucket").applyInPandas(match, "doc_id long, start long, width long")
    found = found.union(hashed_spans(wanted, buckets))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "width")).alias("indexed"))


CUT = (pa.int32(), pa.int64(), pa.int64(), pa.binary())


def removed_runs(size: int, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The maximal runs of bytes that strings with these starts cover, as rows of begin and end."""
    order = np.argsort(starts)
    begin, end = starts[order], np.minimum(starts[order] + widths[order] + LENGTH - 1, size)
    if not len(begin):
        return np.zeros((0, 2), np.int64)
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]])
    return np.stack([begin[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]], axis=1)


def remove_repeats(docs: DataFrame, max_phrases: int = 1_000) -> DataFrame:
    """Each document's bytes without those of earlier strings: doc_id, n_bytes, n_removed, n_spans, kept.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, read as UTF-8; null
    counts as empty. A byte goes if a string of 100 bytes around it also starts
    in a document with a smaller id, or earlier in the same one. Strings are
    judged by the given texts, not by what is left of them. ``n_spans`` counts
    the runs of removed bytes. Repeated rows of one document count as one, and
    each gives its row. Rows without an id keep all their text. Other columns
    are ignored. Where over ``max_phrases`` phrases share an anchor, their
    strings are compared by hash.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null and text is not null")
    buckets = buckets_for(docs.count(), 500)
    spans = stage(spans_by_document(known, buckets, max_phrases), "repeat-spans")
    indexed = stage(indexed_spans(known, spans, buckets), "repeat-index")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            view, out = memoryview(data), []
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            for row, (seen, more) in enumerate(rows):
                at, end = int(offsets[row]), int(offsets[row + 1])
                own = np.frombuffer(seen or b"", SPAN)
                extra = np.array([(x["start"], x["width"]) for x in more or ()], np.int64).reshape(-1, 2)
                runs = removed_runs(end - at, np.r_[own["start"], extra[:, 0]], np.r_[own["width"], extra[:, 1]])
                cuts = np.r_[0, runs.ravel(), end - at].reshape(-1, 2) + at
                kept = b"".join(view[a:b] for a, b in cuts.tolist())
                out.append((end - at, end - at - len(kept), len(runs), kept))
            names = ("n_bytes", "n_removed", "n_spans", "kept")
            columns = list(zip(*out, strict=True)) if out else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            found = {n: pa.array(list(c), t) for n, c, t in zip(names, columns, types, strict=True)}
            yield pa.record_batch({"doc_id": batch.column(0)} | found)

    marked = docs.join(spans.select("doc_id", "seen"), "doc_id", "left").join(indexed, "doc_id", "left")
    return marked.select("doc_id", "text", "seen", "indexed").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def run_repeat_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents, as digests."""
    left = remove_repeats(read(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
