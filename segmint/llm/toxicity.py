"""Scores texts for toxicity with a linear model over character n-grams.

Each distinct n-gram of a text counts once, scaled by its naive Bayes
log-count ratio between the two classes. A logistic regression over these
features, fitted on a bounded sample of labelled texts, gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import labelled_sample, read, utf8

#: Lengths in bytes of the n-grams, at most 8.
SIZES = (5, 8)
BITS = 20


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def ngram_buckets(text: np.ndarray, sizes: tuple[int, ...] = SIZES, bits: int = BITS) -> np.ndarray:
    """Hash bucket of every n-gram of a text's bytes, with a blank before and after it."""
    padded = np.concatenate([[32], text, [32], np.zeros(8, np.uint8)]).astype(np.uint8)
    words = np.ndarray((len(text) + 2,), "<u8", padded.data, strides=(1,))
    found = [
        ((words[: len(words) - n + 1] << np.uint64(64 - 8 * n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
        for n in sizes
    ]
    return np.concatenate(found).astype(np.int64)


@dataclass
class ToxicityModel:
    """``ratio``: log-count ratio of each bucket; ``weight``: what the regression gives to it, times the ratio.

    ``prior`` is the log-odds of the toxic share, for texts without a telling n-gram.
    """

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    prior: float


def fit_toxicity(texts: list[str], toxic: list[int], steps: int = 60, min_count: int = 3) -> ToxicityModel:
    """Fits the ratios, then the regression, on labelled texts (1: toxic).

    Without texts of both classes, every text gets the share of toxic ones.
    """
    y = np.asarray(toxic, np.float32)
    size = 1 << BITS
    if len(set(toxic)) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.0, 1e-3), 1 - 1e-3)
        odds = float(np.log(share / (1 - share)))
        return ToxicityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), odds, odds)
    features, total, ones = [], np.zeros(size, np.int32), np.zeros(size, np.int32)
    for text, label in zip(texts, toxic, strict=True):
        features.append(np.unique(ngram_buckets(lowered(np.frombuffer(text.encode(), np.uint8)))).astype(np.int32))
        total[features[-1]] += 1
        ones[features[-1]] += label
    ratio = np.log((ones + 1) / (ones + 1).sum()) - np.log((total - ones + 1) / (total - ones + 1).sum())
    ratio = np.where((total >= min_count) & (np.abs(ratio) >= 1), ratio, 0).astype(np.float32)
    for k, own in enumerate(features):  # most n-grams tell nothing, and needn't be kept in memory
        features[k] = own[ratio[own] != 0]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(f) for f in features])
    bucket = np.concatenate(features)
    value = ratio[bucket]
    value /= np.sqrt(np.bincount(row, weights=value * value, minlength=len(y)) + 1e-9).astype(np.float32)[row]
    weight, squares = np.zeros(size, np.float32), np.full(size, 1e-6)
    bias, bias_squares = 0.0, 1e-6
    for _ in range(steps):  # adaptive gradient steps over the whole sample
        z = np.bincount(row, weights=value * weight[bucket], minlength=len(y)) + bias
        error = (1 / (1 + np.exp(-z)) - y) / len(y)
        slope = np.bincount(bucket, weights=value * error[row], minlength=size)
        squares += slope * slope
        weight -= (slope / np.sqrt(squares)).astype(np.float32)
        bias_squares += error.sum() ** 2
        bias -= error.sum() / np.sqrt(bias_squares)
    return ToxicityModel(ratio, ratio * weight, float(bias), float(np.log(y.mean() / (1 - y.mean()))))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of each whole text, from 0 to 1; null, empty and other texts without telling n-grams get the toxic share."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        seen = np.zeros(len(model.ratio), bool)
        data, offsets = utf8(texts)
        z = np.zeros(len(texts))
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            seen[ngram_buckets(lowered(data[start:end]))] = True
            buckets = np.flatnonzero(seen)
            seen[buckets] = False
            ratio = model.ratio[buckets]
            squares = (ratio * ratio).sum()
            z[row] = model.bias + model.weight[buckets].sum() / np.sqrt(squares + 1e-9) if squares else model.prior
        return pa.array(1 / (1 + np.exp(-z)))

    return score(text)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 2_000, max_chars: int = 20_000
) -> ToxicityModel:
    """Fits the model on at most ``rows_per_label`` documents of each class of ``labels.toxic`` (0 or 1).

    Rows with a null and texts over ``max_chars`` take no part in learning. The
    bound changes the share of toxic texts in the sample; the scores are put
    back to the share among all labelled rows.
    """
    labels = labels.where(F.col("toxic").isin(0, 1))
    sample = labelled_sample(docs, labels, "toxic", rows_per_label, max_chars)
    toxic = [int(y) for y, _ in sample]
    model = fit_toxicity([t for _, t in sample], toxic)
    if len(set(toxic)) == 2:
        ones, all_rows = labels.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
        prior = float(np.log(ones / (all_rows - ones)))
        model.bias, model.prior = model.bias + prior - model.prior, prior
    return model


def run_toxicity_scores(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all documents; a quarter of them, chosen by id, is held out of learning."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
