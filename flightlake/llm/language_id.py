"""Telling the language of a text from averaged embeddings of hashed subwords.

A text is a bag of hashed character n-grams of its words. Their embeddings are averaged and
fed to a linear softmax, both trained by stochastic gradient descent in numpy on a bounded
sample of labelled documents, whose subwords are counted on the executors. Scores are calibrated by a temperature fitted on documents
that the training leaves out, and predictions below a calibrated score are marked rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.store import Shared

UNKNOWN = "und"
BUCKETS = 1 << 16
N_GRAMS = (2, 3, 4)
# Odd factors that mix the characters of an n-gram.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Texts are looked at in pieces of so many characters, to bound memory; all pieces count.
_PIECE = 1 << 20


def _subwords(text: str) -> np.ndarray:
    """Hashes of all n-grams, spaces standing for word ends; n-grams without letters are left out."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((chars >= 97) & (chars <= 122)) | (chars >= 170)
    # Everything but letters separates words.
    chars = np.where(letter, chars, np.uint32(32))
    chars = np.concatenate([[np.uint32(32)], chars[letter | np.append(True, letter[:-1])], [np.uint32(32)]])
    grams = []
    for n in N_GRAMS:
        size = len(chars) - n + 1
        if size <= 0:
            continue
        mixed = np.full(size, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ chars[k:k + size]) * _FACTORS[k]
        if n > 2:  # no n-gram reaches over a space inside
            inside = np.ones(size, bool)
            for k in range(1, n - 1):
                inside &= chars[k:k + size] != 32
            mixed = mixed[inside]
        grams.append(mixed >> np.uint32(16))
    return np.concatenate(grams) if grams else np.zeros(0, np.uint32)


def count_subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct subwords of the whole text and how often each occurs."""
    if len(text or "") < BUCKETS:
        return np.unique(_subwords(text or "").astype(np.uint16), return_counts=True)
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _PIECE):
        total += np.bincount(_subwords(text[start:start + _PIECE]), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Per-bucket scores (embedding times output layer), the bias, and the calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    @classmethod
    def train(cls, bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dimensions: int = 16, epochs: int = 6,
              rate: float = 0.5, wrong_kept: float = 0.02, seed: int = 0) -> LanguageModel:
        """Fit on four fifths of the counted texts, calibrate temperature and rejection on the rest.

        The rejection score is the highest that at most ``wrong_kept`` of the rightly
        predicted calibration texts fall below, and never above one half.
        """
        names = sorted(set(labels))
        if len(names) < 2:
            return cls(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros(len(names)))
        rng = np.random.default_rng(seed)
        target = np.searchsorted(names, labels)
        order = rng.permutation(len(bags))
        held, fitted = order[:len(order) // 5], order[len(order) // 5:]
        embed = rng.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
        out, bias = np.zeros((dimensions, len(names))), np.zeros(len(names))
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(fitted):
                grams, counts = bags[i]
                if not len(grams):
                    continue
                share = (counts / counts.sum())[:, None]
                mean = (embed[grams] * share).sum(0)
                error = _softmax(mean @ out + bias)
                error[target[i]] -= 1
                back = out @ error
                out -= step * np.outer(mean, error)
                bias -= step * 0.1 * error
                # Averaging shrinks each subword's gradient; the factor makes up for it.
                embed[grams] -= step * np.minimum(share * len(grams), 4.0) * back
        model = cls(names, (embed @ out).astype(np.float32), bias)
        raw = np.array([model._scores(*bags[i]) for i in held]).reshape(-1, len(names))
        if len(raw):
            truth = target[held]
            losses = {t: -np.log(_softmax(raw / t)[np.arange(len(raw)), truth] + 1e-12).mean()
                      for t in np.geomspace(0.25, 8, 21)}
            model.temperature = float(min(losses, key=losses.get))
            score = _softmax(raw / model.temperature)
            right = score.max(1)[score.argmax(1) == truth]
            if len(right):
                model.least_score = float(min(0.5, np.quantile(right, wrong_kept)))
        return model

    def _scores(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts @ self.table[grams] / max(counts.sum(), 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated score; ``und`` with score 0 for null or without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        score = _softmax(self._scores(*count_subwords(text)) / self.temperature)
        return self.languages[int(score.argmax())], float(score.max())


def train_language_model(docs: DataFrame, usable: Column, rows: int = 4000,
                         key: str = "doc_id") -> LanguageModel:
    """Train on a bounded sample of the documents that meet ``usable`` and have a language.

    At most ``rows`` documents are fetched, chosen by a hash of ``key``, about an equal
    share per language as far as there are so many. Their whole texts are counted where they lie,
    and at most ``BUCKETS`` counts a document are fetched. The bound holds for training only. Without any labelled document the model knows no language.
    """
    known = docs.where(usable & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in
              known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    # A document is in if its hash lies below its language's share, so no group is gathered to choose from.
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows / len(counts) / n)])
    drawn = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    chosen = known.where(drawn < F.element_at(shares, F.col("lang")))

    @F.pandas_udf("grams binary, counts binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        bags = [count_subwords(t) for t in texts]
        return pd.DataFrame({"grams": [g.astype("<u2").tobytes() for g, _ in bags],
                             "counts": [c.astype("<u4").tobytes() for _, c in bags]})

    sample = (chosen.where(F.length("text") > 0).select(key, "lang", counted("text").alias("__bag"))
              .select(key, "lang", "__bag.*").orderBy(F.xxhash64(key), key, "lang", "grams", "counts")
              .limit(rows).collect())
    bags = [(np.frombuffer(r["grams"], "<u2"), np.frombuffer(r["counts"], "<u4")) for r in sample]
    return LanguageModel.train(bags, [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from the whole text of each row.

    Null texts and texts without a letter are ``und`` with score 0 and rejected. Existing
    columns of these names are replaced; rows are neither dropped nor merged.
    """
    shared = Shared(docs.sparkSession, model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in texts]
        return pd.DataFrame({"lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                             "rejected": [f[0] == UNKNOWN or f[1] < shared.value.least_score for f in found]})

    marked = docs.withColumn("__judged", judged(F.col("text")))
    return marked.withColumns({c: F.col(f"__judged.{c}")
                               for c in ("lang_pred", "score", "rejected")}).drop("__judged")
