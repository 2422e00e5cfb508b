"""Identify the language of texts.

A multinomial logistic regression on TF-IDF weights of character n-grams (one to
three characters, hashed to a fixed number of features).  Document frequencies
come from every labelled document; the weights are learned with the
follow-the-regularised-leader rule and elastic-net penalties, which leave most of
them zero, from at most ``PER_LANGUAGE`` documents of each language.  A part of
that sample is kept back to fit the temperature that turns scores into honest
probabilities.

Defined results: a null text or one without letters is ``und`` with score 0, and
so is every text if nothing is labelled; rows with the same id are judged one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
FEATURE_BITS = 15
#: Bound of the sample that the weights are fitted on.
PER_LANGUAGE = 400
EPOCHS = 3
#: One document in so many of the sample fits the temperature instead of the weights.
CALIBRATION_SHARE = 5
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the whole text and how often each occurs; none if it has no letters.

    Anything between two words counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    codes = np.concatenate([[32], codes[letter | np.r_[True, letter[:-1]]], [32]]).astype(np.uint32)
    gram, grams = np.zeros(len(codes), np.uint32), []
    for n, factor in enumerate(_FACTORS):
        gram = (gram[:len(codes) - n] + codes[n:]) * factor
        gram ^= gram >> 15
        grams.append((gram * _FACTORS[0]) >> (32 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(grams), minlength=1 << FEATURE_BITS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def tf_idf(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weighted = (1 + np.log(counts)) * self.idf[found]
        return weighted / max(np.linalg.norm(weighted), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        found, counts = features(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.tf_idf(found, counts) @ self.weights[found] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _fit_weights(model: LanguageModel, sample: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Follow the regularised leader over the sample, one document at a time."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - L1, 0) / ((BETA + np.sqrt(ns)) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(sample)):
            truth, found, x = sample[i]
            zs, ns = z[found], n[found]
            w = leader(zs, ns)
            error = softmax(x @ w)
            error[truth] -= 1
            gradient = x[:, None] * error
            squared = ns + gradient**2
            z[found] = zs + gradient - (np.sqrt(squared) - np.sqrt(ns)) / ALPHA * w
            n[found] = squared
    model.weights = leader(z, n)


def _fit_temperature(model: LanguageModel, kept_back: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """The temperature that makes the kept-back labels likeliest.

    Each label counts as a little uncertain, 1 in their number plus 2, so that a
    sample without errors does not give certainty.
    """
    if not kept_back:
        return
    scores = np.stack([x @ model.weights[found] for _, found, x in kept_back])
    truth = np.array([t for t, _, _ in kept_back])

    doubt = 1 / (len(truth) + 2)

    def loss(temperature: float) -> float:
        p = softmax(scores / temperature)[np.arange(len(truth)), truth]
        return -((1 - doubt) * np.log(np.maximum(p, 1e-12)) + doubt * np.log(np.maximum(1 - p, 1e-12))).mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many documents hold each feature, over all rows; the first value is their number."""
    size = 1 << FEATURE_BITS

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                holders[features(text.as_py())[0]] += 1
                holders[size] += 1
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holders[found])], names=["feature", "holders"])

    total = np.zeros(size + 1, np.int64)
    rows = texts.mapInArrow(counted, "feature long, holders long").groupBy("feature").agg(F.sum("holders")).collect()
    for feature, holders in rows:
        total[feature] = holders
    return int(total[size]), total[:size]


def _sample(labelled: DataFrame, size: int) -> DataFrame:
    """``size`` rows of each language, or all if there are fewer: those with the least hash of id and text.

    Only rows with a hash in the lowest part of its range are ranked, a part that holds four
    times as many rows as wanted on average, so the ranking does not grow with the table.
    """
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled
    wanted = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 4 * size / n))])
    draw = F.shiftrightunsigned(F.xxhash64("id", "text"), 11)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    return (labelled.withColumn("draw", draw).where(F.col("draw") * F.lit(2.0**-53) <= wanted[F.col("lang")])
            .withColumn("place", place).where(F.col("place") <= size))


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang") -> LanguageModel:
    """Fit a model on the rows of ``labelled`` that have a language."""
    labelled = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                               F.col(lang_column).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    documents, holders = _document_frequencies(labelled.select("text"))
    chosen = _sample(labelled, PER_LANGUAGE)

    def featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([p[0] for p in pairs], pa.list_(pa.int64())),
                 pa.array([p[1] for p in pairs], pa.list_(pa.float64()))], names=["id", "lang", "found", "counts"])

    schema = T.StructType([labelled.schema["id"], *T.StructType.fromDDL(
        "lang string, found array<bigint>, counts array<double>")])
    rows = sorted(chosen.select("id", "text", "lang").mapInArrow(featured, schema).collect(),
                  key=lambda r: (r.lang, str(r.id), len(r.found), sum(r.counts)))
    languages = sorted({row.lang for row in rows})
    idf = np.log((1 + documents) / (1 + holders)) + 1
    model = LanguageModel(languages, idf, np.zeros((1 << FEATURE_BITS, len(languages))))
    sample = [(languages.index(row.lang), found := np.array(row.found, np.int64), model.tf_idf(found, np.array(row.counts)))
              for row in rows if row.found]
    if sample:
        _fit_weights(model, [s for i, s in enumerate(sample) if i % CALIBRATION_SHARE])
        _fit_temperature(model, sample[::CALIBRATION_SHARE])
    return model


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "lang_pred",
             score_column: str = "score", *, letters: LetterCounts | None = None, sure_score: float = 0.5,
             known_column: str = "known") -> DataFrame:
    """``docs`` with the likeliest language of each text and its probability in two columns that it must not have yet.

    With ``letters``, a third column tells whether the text is in a labelled language: one of at
    least ``sure_score``, or one that its letters belong to.
    """
    added = [T.StructField(language_column, T.StringType()), T.StructField(score_column, T.DoubleType())]
    if letters is not None:
        added.append(T.StructField(known_column, T.BooleanType()))
    schema = T.StructType([*docs.schema, *added])
    at = docs.columns.index(text_column)

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            found = [model.predict(text.as_py()) for text in texts]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                       pa.array([f[1] for f in found], pa.float64())]
            if letters is not None:
                columns.append(pa.array([score >= sure_score or letters.fit(text.as_py())
                                         for text, (_, score) in zip(texts, found, strict=True)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(identified, schema)


def _letters_of(text: str | None) -> np.ndarray:
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes[_letters()[codes]]


@dataclass
class LetterCounts:
    """How much likelier each labelled language makes a letter than a draw from all letters there are.

    ``gains`` holds logarithms, one row for each of the sorted ``letters`` and a last
    one for letters that no labelled text has; one column for each language.
    """
    letters: np.ndarray
    gains: np.ndarray

    def fit(self, text: str | None) -> bool:
        """Whether some language explains the letters of a text better than chance; any will do if none is labelled."""
        codes = _letters_of(text)
        if not len(codes) or not self.gains.shape[1]:
            return len(codes) > 0
        at = np.searchsorted(self.letters, codes)
        at[np.append(self.letters, 0)[at] != codes] = len(self.letters)
        return bool((np.bincount(at, minlength=len(self.gains)) @ self.gains).max() >= 0)


def count_letters(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LetterCounts:
    """The letters of all rows of ``labelled`` that have a language."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter[int]] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                letters, times = np.unique(_letters_of(text.as_py()), return_counts=True)
                found[lang].update(dict(zip(letters.tolist(), times.tolist(), strict=True)))
        rows = [(lang, letter, n) for lang, counts in found.items() for letter, n in counts.items()]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], names=["lang", "letter", "n"])

    texts = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang IS NOT NULL")
    rows = (texts.mapInArrow(counted, "lang string, letter long, n long")
            .groupBy("lang", "letter").agg(F.sum("n").alias("n")).collect())
    languages, letters = sorted({r.lang for r in rows}), np.array(sorted({r.letter for r in rows}), np.int64)
    counts = np.zeros((len(letters) + 1, len(languages)))
    if rows:
        at = np.searchsorted(letters, [r.letter for r in rows])
        counts[at, np.searchsorted(languages, [r.lang for r in rows])] = [r.n for r in rows]
    # Each letter counts once more than it was seen, so a language with few texts rules out little.
    there_are = int(_letters().sum())
    return LetterCounts(letters, np.log((counts + 1) * there_are / (counts.sum(axis=0) + there_are)))
