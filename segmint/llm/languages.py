"""Tells the language of a text by how well it compresses with each language's dictionary.

Each language has a raw-content zstandard dictionary made of sample texts. A
text is encoded with every dictionary, and the language with the smallest
result wins: its dictionary already holds the text's common strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import labelled_sample, read, utf8


def fit_dictionaries(
    docs: DataFrame, lang: str = "lang", rows_per_language: int = 400, max_chars: int = 20_000,
    dictionary_bytes: int = 96_000,
) -> dict[str, bytes]:
    """A raw dictionary for each language, from at most ``rows_per_language`` labelled texts.

    Each text gives an equal share of the dictionary, so one long text can't fill it.
    """
    by_language: dict[str, list[bytes]] = {}
    for name, text in labelled_sample(docs, docs, lang, rows_per_language, max_chars):
        by_language.setdefault(str(name), []).append(text.encode())
    share = {name: max(64, dictionary_bytes // len(texts)) for name, texts in by_language.items()}
    return {name: b"\n".join(t[: share[name]] for t in texts)[:dictionary_bytes] for name, texts in by_language.items()}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, block_bytes: int = 8_192, level: int = 6
) -> DataFrame:
    """Language of each text of ``docs`` (``doc_id``, ``text``): doc_id, lang_pred, score, reliable.

    Long texts are encoded in blocks, so the dictionaries matter to their end.
    ``score`` is the saving of the best dictionary against the second best (0
    to 1). ``reliable`` is false where it is below ``min_margin``: callers that
    want to reject unclear texts drop those. A text that is null or has no
    letter, or any text when there are no dictionaries, is ``und`` with score
    0. Ties go to the first language by name. Repeated rows each get their
    result; other columns are ignored.
    """
    names = sorted(dictionaries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = [zstandard.ZstdCompressionDict(dictionaries[n], dict_type=zstandard.DICT_TYPE_RAWCONTENT) for n in names]
        for dictionary in raw:
            dictionary.precompute_compress(level=level)
        coders = [
            zstandard.ZstdCompressor(level=level, dict_data=d, write_content_size=False, write_dict_id=False).compress
            for d in raw
        ]
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            view = memoryview(data)
            sizes = np.zeros((len(batch), len(names)), np.int64)
            for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                for at in range(start, end, block_bytes):
                    block = view[at : min(at + block_bytes, end)]
                    for k, coder in enumerate(coders):
                        sizes[row, k] += len(coder(block))
            best = sizes.argmin(axis=1) if names else np.zeros(len(batch), np.int64)
            ranked = np.sort(sizes, axis=1)
            saving = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(names) > 1 else np.ones(len(batch))
            known = np.asarray(batch.column(2)) & bool(names)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "lang_pred": pa.array([names[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                    "score": np.where(known, saving, 0.0),
                    "reliable": known & (saving >= min_margin),
                }
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", lettered.alias("lettered"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def run_language_identification(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents; a third of them, chosen by id, is held out of learning."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")
