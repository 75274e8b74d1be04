"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one set and are compared once. MinHash bands bring together
sets that may be similar. Within such a group, pairs are compared a few MinHash values at a time and
dropped as soon as the posterior probability of reaching the threshold falls below a tolerance; the
exact similarity decides on the others. Large groups are compared in blocks, and only the number of
links and the connections of each block leave it, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelake.llm.components import components
from tidelake.llm.shingles import minhash_factors, mixed, permuted, shingle_hashes
from tidelake.llm.tables import corpus_table, stored

THRESHOLD = 0.8
#: A pair at the threshold shares no band once in 20,000 times.
BANDS, ROWS = 25, 5
TOLERANCE = 1e-6
VALUES_AT_ONCE = 25
BLOCK = 128
COLUMNS_AT_ONCE = 4096


def least_agreement(compared: int) -> int:
    """Fewest equal MinHash values of ``compared`` with which a pair stays a candidate.

    With a uniform prior, the similarity's posterior is a beta distribution, whose upper tail is
    the chance that a binomial variable of one more trial is at most the number of equal values.
    """
    tail = 0.0
    for equal in range(compared + 1):
        tail += math.comb(compared + 1, equal) * THRESHOLD**equal * (1 - THRESHOLD) ** (compared + 1 - equal)
        if tail >= TOLERANCE:
            return equal
    return compared


def candidate_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs of rows of two MinHash tables that Bayesian pruning leaves, as positions."""
    pairs = np.argwhere(np.ones((len(left), len(right)), bool))
    equal = np.zeros(len(pairs), np.int64)
    for at in range(0, left.shape[1], VALUES_AT_ONCE):
        now = slice(at, at + VALUES_AT_ONCE)
        equal += (left[pairs[:, 0], now] == right[pairs[:, 1], now]).sum(1)
        stay = equal >= least_agreement(min(at + VALUES_AT_ONCE, left.shape[1]))
        pairs, equal = pairs[stay], equal[stay]
    return pairs


def similarities(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Exact Jaccard similarity of each pair of shingle sets."""
    sizes = np.array([len(s) for s in sets])
    used = np.unique(pairs)
    values, column = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)
    row = np.repeat(np.arange(len(used)), sizes[used])
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(used), len(used)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        now = slice(*np.searchsorted(column, (start, start + COLUMNS_AT_ONCE)))
        member = np.zeros((len(used), COLUMNS_AT_ONCE), np.float32)
        member[row[now], column[now] - start] = 1
        common += member @ member.T
    a, b = np.searchsorted(used, pairs).T
    both = common[a, b].astype(np.float64)
    return both / (sizes[pairs].sum(1) - both)


def compare_block(ids: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray,
                  texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each set, and the smallest set connected to it, within one block pair.

    ``first`` and ``second`` mark the members of the two blocks, which may be the same one.
    """
    sets = [np.unique(shingle_hashes(t)) for t in texts]
    factors = minhash_factors(BANDS * ROWS)
    values = np.stack([permuted(s, factors).min(1) for s in sets])
    left, right = np.flatnonzero(first), np.flatnonzero(second)
    pairs = candidate_pairs(values[left], values[right])
    pairs = np.column_stack([left[pairs[:, 0]], right[pairs[:, 1]]])
    pairs = pairs[pairs[:, 0] < pairs[:, 1]] if (first & second).any() else pairs
    if len(pairs):
        pairs = pairs[similarities(sets, pairs) >= THRESHOLD - 1e-12]
    links, lowest = np.zeros(len(ids), np.int64), ids.copy()
    np.add.at(links, pairs[:, 0], copies[pairs[:, 1]])
    np.add.at(links, pairs[:, 1], copies[pairs[:, 0]])
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, pairs[:, 0], before[pairs[:, 1]])
        np.minimum.at(lowest, pairs[:, 1], before[pairs[:, 0]])
        if (lowest == before).all():
            return links, lowest


def shingle_sets():
    """A column function from text to the identity of its shingle set and its band values."""

    @F.pandas_udf("set binary, bands array<long>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        factors = minhash_factors(BANDS * ROWS)
        salt = np.arange(1, BANDS + 1, dtype=np.uint64)
        for texts in batches:
            rows = []
            for text in texts:
                found = np.unique(shingle_hashes(text))
                if not len(found):
                    rows.append((None, None))
                    continue
                band = permuted(found, factors).min(1).reshape(BANDS, ROWS).astype(np.uint64)
                key = salt
                for r in range(ROWS):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + band[:, r])
                rows.append((blake2b(found.tobytes(), digest_size=16).digest(), key.view(np.int64)))
            yield pd.DataFrame(rows, columns=["set", "bands"])

    return described


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class and the number of links of every row of ``docs`` (doc_id, text).

    A link joins two documents whose similarity is at least 0.8. A class is what links connect, and
    its id is its smallest doc_id. A text without words is alone in its class. Rows that repeat an
    id share a class; a null id has no class and no links.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), shingle_sets()("text").alias("s")).select("doc_id", "s.*"), "sets")
    sets = stored(rows.where("set is not null and doc_id is not null").groupBy("set")
                  .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-sets")

    bands = (rows.join(sets.select("set", F.col("first").alias("doc_id")), ["set", "doc_id"])
             .select("doc_id", F.explode("bands").alias("band")))
    shared = stored(bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("band", "low"), "bands")
    groups = components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct())
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))

    member = (groups.join(blocks, "component").join(sets.withColumnRenamed("first", "node"), "node")
              .withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks")))
    texts = member.join(docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("text is not null"), "node")
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))

    def compare(key: tuple, found: pa.Table) -> pa.Table:
        # A row that repeats an id may hold another text; a set is compared once.
        own, wanted = found["text"].to_pylist(), found["set"].to_pylist()
        seen, at = set(), []
        for i, (text, identity) in enumerate(zip(own, wanted)):
            if identity not in seen and blake2b(np.unique(shingle_hashes(text)).tobytes(), digest_size=16).digest() == identity:
                seen.add(identity)
                at.append(i)
        ids, copies, block = (found[c].to_numpy()[at] for c in ("node", "copies", "own"))
        links, lowest = compare_block(ids, copies, block == key[1].as_py(), block == key[2].as_py(), [own[i] for i in at])
        return pa.table({"node": ids, "lowest": lowest, "links": links})

    linked = stored(met.select("component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                               "node", "copies", "own", "set", "text")
                    .groupBy("component", "x", "y").applyInArrow(compare, "node long, lowest long, links long"), "links")
    classes = components(linked.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    counted = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = stored(sets.withColumnRenamed("first", "node").join(classes, "node", "left").join(counted, "node", "left")
                   .select("set", F.coalesce("component", "node").alias("class_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return rows.select("doc_id", "set").join(known, "set", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of every class, with all of its columns; null ids stay."""
    copies = near_duplicates(docs).where("class_id <> doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(stored(copies, "copies"), F.col("doc_id") == F.col("copy"), "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
