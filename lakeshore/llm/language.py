"""Identify the language of texts: first the family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table
from lakeshore.llm.grams import letter_grams, mean_weights, portions
from lakeshore.llm.samples import labelled_sample

# Language families by ISO 639-1 code. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
SIZES, BUCKETS = (1, 2, 3, 4), 8192
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages by family, and a separating plane for each pair of families and each pair of languages in one."""

    families: dict[str, list[str]] = field(default_factory=dict)
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 0), np.float32))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _plane(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 1500) -> tuple[np.ndarray, float]:
    """A linear support vector machine for labels -1 and 1, by stochastic subgradients; both labels weigh the same."""
    rng, w, mean = np.random.default_rng(0), np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    sides = [np.flatnonzero(y < 0), np.flatnonzero(y > 0)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(side, 32) for side in sides])
        margin = (x[rows] @ w[:-1] + w[-1]) * y[rows]
        wrong = rows[margin < 1]
        w *= 1 - 1 / (step + 1)
        w[:-1] += y[wrong] @ x[wrong] / (penalty * (step + 1) * len(rows))
        w[-1] += y[wrong].sum() / (penalty * (step + 1) * len(rows))
        if 2 * step > steps:
            mean += w
    mean /= steps - steps // 2
    return mean[:-1], mean[-1]


def train(labelled: DataFrame, per_language: int = 250) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of about ``per_language`` rows of each language."""
    sample, _ = labelled_sample(labelled, "lang", per_language)
    texts, labels = [], []
    for lang, text in sample:
        # Whole texts, and their first words as texts of their own, as short texts occur too.
        for part in (text, " ".join(text[:400].split()[:12])):
            texts.append(part)
            labels.append(lang)
    if not texts:
        return LanguageModel()
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for start, run in portions(texts):
        for grams, owners in letter_grams(run, SIZES, BUCKETS):
            x[start:start + len(run)] += np.bincount(owners * BUCKETS + grams, minlength=len(run) * BUCKETS).reshape(len(run), BUCKETS)
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
    scale = 1 / (np.sqrt((x ** 2).mean(axis=0)) + 1e-4) / BUCKETS ** 0.5
    x *= scale.astype(np.float32)
    labels = np.array(labels)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(labels)):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    kinds = np.array([FAMILY_OF.get(lang, lang) for lang in labels])
    pairs, planes = [], []
    for names, own in [(list(families), kinds), *((langs, labels) for langs in families.values())]:
        for a, b in combinations(names, 2):
            rows = np.flatnonzero((own == a) | (own == b))
            pairs.append((a, b))
            planes.append(_plane(x[rows], np.where(own[rows] == a, 1.0, -1.0)))
    weights = np.array([w * scale for w, _ in planes], np.float32).reshape(len(planes), BUCKETS).T.copy()
    return LanguageModel(families, pairs, weights, np.array([b for _, b in planes]))


def _duels(names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most pairs, larger margins deciding a tie, and how clearly it wins its closest pair."""
    wins, closest = np.zeros((n, len(names))), np.ones((n, len(names)))
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        sure = 1 / (1 + np.exp(-2 * np.clip(margins[a, b], -20, 20)))
        wins[:, i] += (sure >= 0.5) + sure * 1e-3
        wins[:, j] += (sure < 0.5) + (1 - sure) * 1e-3
        closest[:, i], closest[:, j] = np.minimum(closest[:, i], sure), np.minimum(closest[:, j], 1 - sure)
    best = wins.argmax(axis=1)
    return best, closest[np.arange(n), best]


def predict(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and certainty (0 to 1) of each text."""
    margin = mean_weights(texts, model.weights, SIZES) + model.biases
    margins = {pair: margin[:, k] for k, pair in enumerate(model.pairs)}
    family, sure = _duels(list(model.families), margins, len(texts))
    langs = np.full(len(texts), UNKNOWN, object)
    for k, names in enumerate(model.families.values()):
        rows = np.flatnonzero(family == k)
        best, closest = _duels(names, {pair: m[rows] for pair, m in margins.items()}, len(rows))
        langs[rows] = np.array(names, object)[best]
        sure[rows] *= closest
    return langs, sure


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` of a text.

    The whole text counts. A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if the model knows no language.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [predict(run, model) for _, run in portions(batch.tolist())] if model.families else []
            langs = np.concatenate([p[0] for p in parts]) if parts else np.full(len(batch), UNKNOWN, object)
            yield pd.DataFrame({"lang_pred": langs, "score": np.concatenate([p[1] for p in parts]) if parts else 0.0})

    found, letters = identify(text), F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(letters, found["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"), F.when(letters, found["score"]).otherwise(0.0).alias("score"))


def drop_unknown_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Keep the documents whose text has a language, with their columns as they are."""
    return docs.where(language_of(docs["text"], train(labelled))["lang_pred"] != UNKNOWN)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    third = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    model = train(docs.where(third != 1))
    return (docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
