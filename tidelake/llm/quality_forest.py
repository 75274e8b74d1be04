"""Quality rules scored by an isolation forest.

Each text is reduced to a few exact rule statistics. Two fixed rules reject texts that are too
short or mostly repeat themselves. An isolation forest judges the others: trees split the
statistics at random, documents that few splits set apart are anomalous, and the scores beyond
which one is rejected come from labelled rows. Texts in which different rules fire are anomalous
to different degrees, so each combination of fired rules has a limit of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_SCHEMA = ", ".join(f"{c} long" for c in STATS) + ", base_failed boolean, kept boolean, anomaly double"


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ranks = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(ranks) == len(words):
        return 0
    word = np.fromiter(map(ranks.__getitem__, words), np.int64, len(words))
    key, size = word[:n], len(ranks)
    for k in range(1, WINDOW):
        if size * len(ranks) >= 2**62:  # rank the windows so far, so that keys stay exact
            values, key = np.unique(key, return_inverse=True)
            size = len(values)
        key, size = key * len(ranks) + word[k:n + k], size * len(ranks)
    order = np.sort(key)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    repeated, covered = np.isin(key, twice), np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:n + k] |= repeated
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Exact statistics of one whole text, in the order of ``STATS``; null counts as empty."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def features(stats: np.ndarray) -> np.ndarray:
    """Rates per word. Symbols are on a log scale, so that splits fall between none and few;
    repeats are not, as a few of them are common in good texts."""
    rates = stats[:, 1:] / np.maximum(stats[:, 0], 1)[:, None]
    rates[:, 1] = np.log(rates[:, 1] + 0.001)
    return rates


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: ``feature`` is -1 at a leaf, whose ``value`` is its path length."""

    feature: np.ndarray
    value: np.ndarray
    norm: float
    depth: int
    limits: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; shorter paths score higher."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (x[rows, f] >= value[node]))
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / self.norm)


# Good labelled rows that a limit of their own takes.
FEWEST = 30


def mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_forest(x: np.ndarray, trees: int, rows_per_tree: int, seed: int) -> IsolationForest:
    rng = np.random.default_rng(seed)
    take = min(rows_per_tree, len(x))
    depth = max(1, int(np.ceil(np.log2(max(take, 2)))))
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1, np.int64)
    value = np.zeros(feature.shape)

    def grow(t: int, node: int, rows: np.ndarray, level: int) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if level == depth or not len(varied):
            value[t, node] = level + mean_path(len(rows))
            return
        f = rng.choice(varied)
        at = rng.uniform(low[f], high[f])
        feature[t, node], value[t, node] = f, at
        right = rows[:, f] >= at
        grow(t, 2 * node + 1, rows[~right], level + 1)
        grow(t, 2 * node + 2, rows[right], level + 1)

    for t in range(trees):
        grow(t, 0, x[rng.choice(len(x), take, replace=False)], 0)
    return IsolationForest(feature, value, max(mean_path(take), 1.0), depth, np.full(8, np.inf))


def fit_quality(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, bad_share: float = 0.03,
                max_false_rejects: float = 0.001, trees: int = 100, rows_per_tree: int = 256,
                seed: int = 7) -> IsolationForest | None:
    """Fit the forest and its limit on at most ``sample_rows`` labelled rows.

    Trees grow on good rows with a small share of bad ones, so that what sets bad rows apart is
    rare. A limit rejects at most ``max_false_rejects`` of the good rows with the same fired rules, or of
    all good rows where few fire the same. Without good labelled rows there is no model (None),
    and only the fixed rules apply.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label")
              .limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", _statistics()("text").alias("s")).select("label", "s.*").toPandas())
    stats = rows[STATS].to_numpy(np.int64)
    order = np.lexsort([*stats.T, rows["label"]])
    stats, good = stats[order], rows["label"].to_numpy()[order] == 1
    x, judged = features(stats), ~base_failed(stats)
    if not (good & judged).any():
        return None
    bad = np.random.default_rng(seed).permutation(np.flatnonzero(~good))[:int(np.ceil(bad_share * good.sum()))]
    forest = fit_forest(x[np.concatenate([np.flatnonzero(good), bad])], trees, rows_per_tree, seed)
    x, good = x[judged], good[judged]
    scores, rules = forest.score(x), fired_rules(stats[judged])
    for r in range(len(forest.limits)):
        kept, bad = scores[good & (rules == r)], scores[~good & (rules == r)]
        kept = np.sort(kept if len(kept) >= FEWEST or len(bad) and len(kept) else scores[good])
        edge = kept[min(len(kept) - 1, int(len(kept) * (1 - max_false_rejects)))]
        bad = bad[bad > edge]
        # Half way to the bad rows, if there are any, so that good texts unlike the labelled ones have room.
        forest.limits[r] = edge + (np.quantile(bad, 0.01) - edge) / 2 if len(bad) else edge
    return forest


def fired_rules(stats: np.ndarray) -> np.ndarray:
    """Which of symbols, repeated lines and repeated words a text has, as a number below 8."""
    return (stats[:, 2:] > 0) @ np.array([1, 2, 4])


def base_failed(stats: np.ndarray) -> np.ndarray:
    return (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEAT_PERCENT * stats[:, 0])


def _statistics():
    @F.pandas_udf(", ".join(f"{c} long" for c in STATS))
    def statistics(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in text], columns=STATS)

    return statistics


def quality_verdict(forest: IsolationForest | None):
    """A column function from text to a struct of statistics and verdict (``VERDICT_SCHEMA``)."""

    @F.pandas_udf(VERDICT_SCHEMA)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for text in batches:
            stats = np.array([text_statistics(t) for t in text], np.int64).reshape(-1, len(STATS))
            out = pd.DataFrame(stats, columns=STATS)
            out["base_failed"] = failed = base_failed(stats)
            out["anomaly"] = score = forest.score(features(stats)) if forest else np.zeros(len(stats))
            out["kept"] = ~failed & (score <= (forest.limits[fired_rules(stats)] if forest else np.inf))
            yield out[[*STATS, "base_failed", "kept", "anomaly"]]

    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document; other columns of ``docs`` are left out.

    Null and empty texts have zero words and fail; repeated rows are judged alike.
    """
    verdict = quality_verdict(fit_quality(docs, labels))
    return docs.select("doc_id", verdict("text").alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all of their columns."""
    verdict = quality_verdict(fit_quality(docs, labels))
    return docs.where(verdict("text")["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and the quality verdict of every document."""
    return judge_quality(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
