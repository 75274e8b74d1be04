"""Language identification from averaged hashed subwords.

A text is the average of the embeddings of its three- and four-byte subwords, hashed into a fixed
number of buckets; a linear softmax on top names the language. Both are trained by stochastic
gradient descent on a bounded sample of labelled documents. As the model is linear, it is applied
as one table of scores per bucket. Probabilities are calibrated on documents kept out of the
training, which also set the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table

BUCKET_BITS = 16
SUBWORDS = ((3, 2654435761), (4, 2246822519))  # length in bytes and odd multiplier of its hash
CHUNK = 1 << 20
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
UNDETERMINED = "und"


def buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of the lower-cased text, a bounded piece at a time."""
    letters = b" ".join(text.lower().encode("utf-8", "replace").translate(NOT_LETTERS).split())
    data = np.frombuffer(b" " + letters + b"   ", np.uint8)
    for start in range(0, len(data) - 3, CHUNK):
        piece = data[start:start + CHUNK + 3].astype(np.uint32)
        n = len(piece) - 3
        code = piece[:n] | piece[1:n + 1] << 8 | piece[2:n + 2] << 16
        for length, factor in SUBWORDS:
            if length == 4:
                code = code | piece[3:] << 24
            yield (code * np.uint32(factor)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # score of each bucket for each language
    bias: np.ndarray
    least_score: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability and whether to accept it; ``und`` without any letter."""
        if not self.languages or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for found in buckets(text):
            total += self.table.take(found, axis=0).sum(0, dtype=np.float64)
            n += len(found)
        p = softmax(total / n + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.least_score)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def subword_shares():
    """A column function from text to its buckets and the share of subwords in each."""

    @F.pandas_udf("buckets binary, shares binary")
    def shares(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            count = sum(np.bincount(b, minlength=1 << BUCKET_BITS) for b in buckets(t))
            found = np.flatnonzero(count)
            rows.append((found.astype(np.uint32).tobytes(), (count[found] / count.sum()).astype(np.float32).tobytes()))
        return pd.DataFrame(rows, columns=["buckets", "shares"])

    return shares


def training_sample(docs: DataFrame, per_language: int, most_rows: int) -> pd.DataFrame:
    """Up to about ``per_language`` labelled documents of each language, chosen by a hash of their id.

    With so many languages that these would exceed ``most_rows``, each gets an equal part of those.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    counts = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return pd.DataFrame({"lang": [], "buckets": [], "shares": []})
    per_language = min(per_language, most_rows / len(counts))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.where(draw < F.try_element_at(share, "lang")).where(F.col("text").rlike(r"\p{L}"))
    return (rows.select("doc_id", "lang", subword_shares()("text").alias("s")).select("doc_id", "lang", "s.*")
            .toPandas().sort_values(["doc_id", "lang", "buckets"]))


def fit_language(docs: DataFrame, *, per_language: int = 500, most_rows: int = 20_000, dimensions: int = 16,
                 epochs: int = 8, rate: float = 20.0, most_rejected: float = 0.001, seed: int = 11) -> LanguageModel:
    """Train on at most about ``most_rows`` labelled rows of ``docs``; every fifth of them calibrates instead."""
    rows = training_sample(docs, per_language, most_rows)
    languages = sorted(set(rows["lang"]))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)) / dimensions
    weights, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    if not languages:
        return LanguageModel([], np.zeros((1, 0), np.float32), bias)
    data = [(np.frombuffer(b, np.uint32), np.frombuffer(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
    truth = np.array([languages.index(x) for x in rows["lang"]])
    held = np.arange(len(data)) % 5 == 4
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            found, share = data[i]
            hidden = share @ table[found]
            error = softmax(hidden @ weights + bias)
            error[truth[i]] -= 1
            back = weights @ error
            weights -= step * 0.1 * np.outer(hidden, error)
            bias -= step * 0.01 * error
            table[found] -= step * share[:, None] * back
    scores = table @ weights
    checked = np.flatnonzero(held) if held.any() else train
    logits = np.array([data[i][1] @ scores[data[i][0]] + bias for i in checked])
    right = truth[checked]
    heats = 2.0 ** np.arange(-4, 5)
    loss = [-np.log(softmax(logits * h)[np.arange(len(right)), right] + 1e-12).mean() for h in heats]
    heat = heats[int(np.argmin(loss))]
    p = softmax(logits * heat)
    good = p.argmax(1) == right
    least = np.quantile(p.max(1)[good], most_rejected) if good.any() else 0.0
    wrong = p.max(1)[~good]
    # No higher than the best mistake: what lies above it need not be rejected.
    if len(wrong):
        least = min(least, wrong.max())
    return LanguageModel(languages, (scores * heat).astype(np.float32), bias * heat, float(least))


def language_of(model: LanguageModel):
    """A column function from text to a struct of language, score and acceptance."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for text in batches:
            yield pd.DataFrame([model.predict(t) for t in text], columns=["lang_pred", "score", "accepted"])

    return predicted


def held_out() -> Column:
    """Documents never trained on: the crc32 of their id leaves remainder 2 by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, whole text read; null or letterless texts are ``und``."""
    predicted = language_of(fit_language(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), predicted("text").alias("p")).select("doc_id", "held_out", "p.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is accepted, with all of their columns."""
    return docs.where(language_of(fit_language(docs.where(~held_out())))("text")["accepted"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language, probability and acceptance for every document."""
    return identify_languages(corpus_table(spark, folder, "documents"))
