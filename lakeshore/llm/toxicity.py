"""Score texts for toxicity with averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table
from lakeshore.llm.grams import letter_grams, mean_weights, portions, words_once
from lakeshore.llm.samples import labelled_sample

SIZES, BUCKETS, WIDTH = (3, 4, 5), 1 << 16, 8
# The average of a text moves little by one word; this factor makes a word count.
SHARPNESS = 1000.0
# A subword of fewer training texts says nothing about others.
LEAST_TEXTS = 5
# Subwords of no meaning that each text has besides its own, so that a text of one or two words is no extreme.
NEUTRAL = 300


@dataclass
class ToxicityModel:
    """Embedding of each subword bucket and the softmax layer over their average; class 1 is toxic."""

    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def subword_weights(self) -> np.ndarray:
        """What each subword adds to the log odds of class 1: averaging and the linear layer change places."""
        return (self.embeddings @ (self.layer[:, 1] - self.layer[:, 0]) * SHARPNESS).astype(np.float32)[:, None]


def log_odds(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    """Log odds of class 1 for each text."""
    grams = mean_weights(words_once(texts), model.subword_weights(), SIZES, within_words=True, neutral=NEUTRAL)
    return grams[:, 0] + float(model.bias[1] - model.bias[0])


def fit(texts: list[str], labels: np.ndarray, row_weights: np.ndarray, epochs: int = 12, rate: float = 0.05, decay: float = 3e-4, size: int = 64) -> ToxicityModel:
    """Train embeddings and softmax layer together by Adam on the weighted log loss."""
    rng = np.random.default_rng(0)
    rows = []
    for _, run in portions(texts):
        found = list(letter_grams(words_once(run), SIZES, BUCKETS, within_words=True))
        keys = np.concatenate([owners * BUCKETS + grams for grams, owners in found])
        keys, counts = np.unique(keys, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(len(run) + 1) * BUCKETS)
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows.append(((keys[a:b] % BUCKETS).astype(np.int32), (counts[a:b] / (counts[a:b].sum() + NEUTRAL) * SHARPNESS).astype(np.float32)))
    seen = np.bincount(np.concatenate([grams for grams, _ in rows]), minlength=BUCKETS) if rows else np.zeros(BUCKETS)
    rows = [(grams[keep], values[keep]) for grams, values in rows for keep in [seen[grams] >= LEAST_TEXTS]]
    params = [rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32) * 0.01, rng.normal(0, 0.3, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    mean_params = [p.copy() for p in params]
    for epoch in range(epochs if rows else 0):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // size)):
            grams = np.concatenate([rows[k][0] for k in batch])
            values = np.concatenate([rows[k][1] for k in batch])
            owners = np.repeat(np.arange(len(batch)), [len(rows[k][0]) for k in batch])
            mean = np.stack([np.bincount(owners, values * params[0][grams, w], len(batch)) for w in range(WIDTH)], axis=1)
            logits = mean @ params[1] + params[2]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2)[labels[batch]]) * row_weights[batch, None] / len(batch)
            share = np.bincount(grams, values * error[owners, 1], BUCKETS)
            slopes = [share[:, None] * (params[1][:, 1] - params[1][:, 0]) + decay * params[0], mean.T @ error + decay * params[1], error.sum(axis=0)]
            step += 1
            for p, slope, m, v in zip(params, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
        # The last half of the epochs is averaged: single steps are noisy.
        for p, kept in zip(params, mean_params):
            kept += (p - kept) / max(1, epoch + 1 - epochs // 2)
    return ToxicityModel(*mean_params)


def calibrated(model: ToxicityModel, texts: list[str], labels: np.ndarray, row_weights: np.ndarray) -> ToxicityModel:
    """Move the bias so that a score of 0.5 is the cut with the best F1 on texts that were not trained on."""
    if not 0 < labels.sum() < len(labels):
        return model
    odds = np.concatenate([log_odds(run, model) for _, run in portions(texts)])
    order = np.argsort(-odds, kind="stable")
    hits, taken = np.cumsum((labels * row_weights)[order]), np.cumsum(row_weights[order])
    best = int(np.argmax(2 * hits / (taken + hits[-1])))
    cut = (odds[order[best]] + odds[order[min(best + 1, len(order) - 1)]]) / 2
    return ToxicityModel(model.embeddings, model.layer, model.bias - np.array([0, cut], np.float32))


def train(labelled: DataFrame, per_label: int = 2000, texts: DataFrame | None = None) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1) of about ``per_label`` rows of each label.

    With ``texts``, the labels have a doc_id instead, and the texts are looked up there.

    Rows weigh so that both labels keep their shares of all labelled rows.
    """
    sample, shares = labelled_sample(labelled.where("toxic in (0, 1)"), "toxic", per_label, texts=texts)
    weights = np.array([1 / shares[label] for label, _ in sample])
    texts, labels = [text for _, text in sample], np.array([label for label, _ in sample], int)
    weights = weights / weights.mean() if len(weights) else weights
    # Every fourth row is kept back to calibrate.
    last = np.arange(len(texts)) % 4 == 3
    model = fit([t for t, held in zip(texts, last) if not held], labels[~last], weights[~last])
    return calibrated(model, [t for t, held in zip(texts, last) if held], labels[last], weights[last])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from the whole text; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            odds = [log_odds(run, model) for _, run in portions(batch.tolist())]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30))) if odds else [], dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fifth = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train(labels.where(fifth != 0), texts=docs)
    return (docs.select("doc_id", F.coalesce(fifth == 0, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
