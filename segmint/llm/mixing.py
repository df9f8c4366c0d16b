"""Finds how often to use each document so that a corpus has given shares of tokens per domain.

A classifier learned from a labelled table gives every document a probability
for each domain. Projected gradient steps then fit a nonnegative rate for each
document, so that the expected tokens of each domain meet their target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .corpus import labelled_sample, read, utf8

BITS = 12

#: Share of tokens wanted from each domain: the language, and whether the text is marked as good or poor.
TARGETS = {
    "de-good": 0.17, "de-poor": 0.01,
    "en-good": 0.50, "en-poor": 0.02,
    "es-good": 0.12, "es-poor": 0.01,
    "fr-good": 0.16, "fr-poor": 0.01,
}


def profile(text: np.ndarray) -> np.ndarray:
    """Frequencies of a text's hashed three-byte strings, scaled to length 1."""
    x = text.astype(np.uint32)
    grams = (x[:-2] | (x[1:-1] << 8) | (x[2:] << 16)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    counts = np.sqrt(np.bincount(grams, minlength=1 << BITS).astype(np.float32))
    return counts / max(float(np.sqrt((counts * counts).sum())), 1.0)


def fit_domains(sample: list[tuple[str, str]], domains: list[str], steps: int = 80) -> np.ndarray:
    """Weights of a softmax regression from profiles to domains; the last row is the bias.

    The result is a matrix of profile entries by domains. Without rows, all are equally likely.
    """
    weights = np.zeros(((1 << BITS) + 1, len(domains)), np.float32)
    rows = [(text, domains.index(name)) for name, text in sample if name in domains]
    if not rows:
        return weights
    x = np.stack([np.r_[profile(np.frombuffer(t.encode(), np.uint8)), np.float32(1)] for t, _ in rows]).astype(np.float32)
    y = np.eye(len(domains), dtype=np.float32)[[k for _, k in rows]]
    squares = np.full(weights.shape, 1e-8, np.float32)
    for _ in range(steps):  # adaptive gradient steps over the whole sample
        z = np.exp((z := x @ weights) - z.max(axis=1, keepdims=True))
        slope = x.T @ (z / z.sum(axis=1, keepdims=True) - y) / len(x) + 1e-5 * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def domain_posteriors(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Tokens (words between blanks) and domain probabilities p0, p1, ... of each text, by doc_id."""
    n = weights.shape[1]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            found, tokens = np.zeros((len(batch), 1 << BITS), np.float32), np.zeros(len(batch), np.int64)
            for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                text = data[start:end]
                solid = text > 32
                tokens[row] = solid[:1].sum() + (solid[1:] & ~solid[:-1]).sum()
                if len(text) > 2:
                    found[row] = profile(text)
            z = found @ weights[:-1] + weights[-1]
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            yield pa.record_batch(
                {"doc_id": batch.column(0), "tokens": tokens} | {f"p{k}": p[:, k].astype(np.float64) for k in range(n)}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, tokens long, " + ", ".join(f"p{k} double" for k in range(n))
    return docs.select("doc_id", "text").mapInArrow(classify, shape)


def fit_rates(posteriors: DataFrame, targets: list[float], tolerance: float = 1e-3, max_steps: int = 60) -> DataFrame:
    """Adds ``rate``: how often to use each document, from 0, starting at 1 for all.

    Minimises the squared gaps between the expected tokens of each domain and
    its share of all tokens, each over the domain's tokens at rate 1. With that
    scale a full step never overshoots. It ends when all gaps are below
    ``tolerance`` of all tokens, or no step helps: a domain without documents
    can't be filled.
    """
    columns = [f"p{k}" for k in range(len(targets))]

    def expected(rows: DataFrame) -> np.ndarray:
        sums = [F.sum(F.col("tokens") * F.col(p) * F.col("rate")) for p in columns]
        return np.array([x or 0.0 for x in rows.select(*sums).first()])

    rates = posteriors.withColumn("rate", F.lit(1.0))
    mass = now = expected(rates)
    total, before = mass.sum(), np.inf
    wanted = np.asarray(targets) / max(sum(targets), 1e-12) * total
    for step in range(1, max_steps + 1):
        gaps = now - wanted
        if total == 0 or np.abs(gaps).max() <= tolerance * total or before - np.abs(gaps).sum() <= 1e-6 * total:
            break
        before = np.abs(gaps).sum()
        slope = gaps / np.maximum(mass, 1.0)
        move = sum((F.col(p) * float(g) for p, g in zip(columns, slope, strict=True)), F.lit(0.0))
        rates = rates.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - move))
        if step % 10 == 0:  # keeps the expression of the rate short
            rates = stage(rates, "mixing-rates")
        now = expected(rates)
    return rates


def mix_documents(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], rows_per_domain: int = 300, max_chars: int = 20_000
) -> DataFrame:
    """How often to use each document: doc_id, tokens, domain, certainty, rate.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``domain``, of which at most ``rows_per_domain`` rows each are learned from.
    ``domain`` is the likeliest one and ``certainty`` its probability. A rate of
    2 means to use the text twice, 0 not at all, 0.3 in three of ten passes.
    Null or empty texts have no tokens and keep the rate of their
    probabilities. Repeated rows each get their rate; other columns are ignored.
    """
    domains = sorted(targets)
    weights = fit_domains(labelled_sample(docs, labels, "domain", rows_per_domain, max_chars), domains)
    posteriors = stage(domain_posteriors(docs, weights), "mixing-posteriors")
    rates = fit_rates(posteriors, [targets[d] for d in domains])
    best = F.greatest(*[F.col(f"p{k}") for k in range(len(domains))]) if len(domains) > 1 else F.col("p0")
    name = F.coalesce(*[F.when(F.col(f"p{k}") == best, F.lit(d)) for k, d in enumerate(domains)])
    return rates.select("doc_id", "tokens", name.alias("domain"), best.alias("certainty"), "rate")


def language_quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: its language, and good or poor by ``labels.quality``."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    known = labels.select("doc_id", quality.alias("_quality")).where("_quality is not null")
    named = docs.select("doc_id", "lang").where("lang is not null").join(known, "doc_id")
    return named.select("doc_id", F.concat_ws("-", "lang", "_quality").alias("domain"))


def run_mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Rates of all documents for the target weights."""
    docs = read(spark, tables, "documents")
    return mix_documents(docs, language_quality_domains(docs, read(spark, tables, "labels")), TARGETS)
