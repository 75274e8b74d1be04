"""Exact search for the vectors with the highest inner products, by MaxScore over dimensions.

Vectors are rounded to integers, and each dimension is a query term with a posting for every
candidate. Within a shard, a term's largest and smallest products bound what it can add. Terms with
the widest bounds are essential: their postings are traversed for all candidates. The others are
probed only for candidates that can still reach the best results found so far, in this shard or an
earlier one. Every shard meets every block of queries where the shards are read: neither is copied
for the other, and a task passes on only its best results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidelake.llm.tables import corpus_table, stored

SCALE = 256
SHARD_VECTORS = 4096
QUERY_BLOCK = 2048
QUERIES_AT_ONCE = 256
TERMS_AT_ONCE = 16
PROBED_SHARE = 1 / 32
PACKED = "ids binary, terms binary, n_terms int"


def packed(ids: list[int], vectors: list[list[float]]) -> tuple[bytes, bytes, int]:
    """Ids and integer vectors, term by term, in as few bytes as they need; shorter vectors end in zeros."""
    n_terms = max(map(len, vectors))
    terms = np.zeros((n_terms, len(ids)), "<i8")
    for i, v in enumerate(vectors):
        terms[:len(v), i] = np.floor(SCALE * np.array(v, np.float64))
    width = next(w for w in (2, 4, 8) if w == 8 or -1 << 8 * w - 1 <= terms.min() and terms.max() < 1 << 8 * w - 1)
    return np.array(ids, "<i8").tobytes(), terms.astype(f"<i{width}").tobytes(), n_terms


def unpacked(ids: bytes, terms: bytes, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(terms, f"<i{len(terms) // (n_terms * len(numbers))}").reshape(n_terms, -1)


def max_score(weights: np.ndarray, terms: np.ndarray, own: np.ndarray, least: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries, candidates and scores of all pairs that may be among a query's ``k`` best; all ties are kept.

    ``weights`` and ``terms`` have a row for each dimension and a column for each query or candidate.
    ``own`` marks pairs that are left out, and ``least`` is the score that each query's results must reach.
    """
    exact = np.issubdtype(terms.dtype, np.floating)  # bounds of whole numbers near 64 bits could overflow
    lowest = -np.inf if exact else np.iinfo(terms.dtype).min
    low, high = terms.min(1)[:, None], terms.max(1)[:, None]
    order = np.argsort(-(np.abs(weights).sum(1, dtype=float) * (high - low)[:, 0]), kind="stable")
    step = TERMS_AT_ONCE if exact else len(order)
    own = np.nonzero(own)
    scores = np.zeros((weights.shape[1], terms.shape[1]), terms.dtype)
    for at in range(0, len(order), step):
        now, rest = order[at:at + step], order[at + step:]
        scores += weights[now].T @ terms[now]
        scores[own] = lowest
        ends = weights[rest] * low[rest], weights[rest] * high[rest]
        if (least == lowest).any() and scores.shape[1] > k:
            # The k-th best score that is certain by now; what cannot reach it is out.
            certain = np.partition(scores, -k, axis=1)[:, -k] + np.minimum(*ends).sum(0)
            least = np.maximum(least, certain.astype(terms.dtype))
        competitive = scores >= (least - np.maximum(*ends).sum(0).astype(terms.dtype))[:, None]
        if not len(rest) or np.count_nonzero(competitive) < PROBED_SHARE * competitive.size:
            break
    competitive[own] = False
    query, found = np.nonzero(competitive)
    return query, found, scores[query, found] + np.einsum("tp,tp->p", weights[np.ix_(rest, query)], terms[np.ix_(rest, found)])


def best(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` first rows of each query: highest scores, then smallest ids. Rows are query, vec_id and score."""
    order = np.lexsort((rows[1], -rows[2], rows[0]))
    query = rows[0][order]
    place = np.arange(len(order)) - np.searchsorted(query, query)
    return [c[order[place < k]] for c in rows]


def search_shard(queries: tuple[np.ndarray, np.ndarray], shard: tuple[np.ndarray, np.ndarray],
                 known: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best candidates of each query of a block, among those ``known`` and those of one shard."""
    (query_ids, weights), (ids, terms) = queries, shard
    shared = min(len(weights), len(terms))
    reach = float(np.abs(weights.astype(float)).max(initial=0)) * float(np.abs(terms.astype(float)).max(initial=0)) * shared
    # Floating point is exact up to these sizes, and faster.
    kind = np.float32 if reach < 2**22 else np.float64 if reach < 2**51 else np.int64
    weights, terms = weights[:shared].astype(kind), terms[:shared].astype(kind)
    least = np.full(len(query_ids), np.iinfo(kind).min if kind is np.int64 else -np.inf, kind)
    full = np.flatnonzero(np.bincount(known[0], minlength=len(query_ids)) == k)
    least[full] = known[2][np.searchsorted(known[0], full, "right") - 1]
    out = [known]
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        some = slice(at, at + QUERIES_AT_ONCE)
        query, found, scores = max_score(weights[:, some], terms, query_ids[some, None] == ids, least[some], k)
        out.append(best([query + at, ids[found], scores.astype(np.int64)], k))
    return best([np.concatenate(c) for c in zip(*out)], k)


def nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` best other vectors of each row for which ``is_query`` holds, ties to smaller ids.

    ``vectors`` has vec_id and embedding. Rows whose id or vector is null, and vectors with null or
    non-finite components, take no part. Rows that repeat a query's id search on their own, and no
    row finds its own id. Scores must fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null and size(embedding) > 0").where(finite)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_VECTORS):
                part = batch.slice(at, SHARD_VECTORS)
                ids, terms, n = packed(part["vec_id"].to_pylist(), part["embedding"].to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([ids]), pa.array([terms]), pa.array([n], pa.int32())], ["ids", "terms", "n_terms"])

    def query_block(key: tuple, rows: pa.Table) -> pa.Table:
        ids, terms, n = packed(rows["vec_id"].to_pylist(), rows["embedding"].to_pylist())
        return pa.table({"block": [key[0].as_py()], "query_ids": [ids], "query_terms": [terms], "query_n_terms": pa.array([n], pa.int32())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                queries = unpacked(row["query_ids"], row["query_terms"], row["query_n_terms"])
                known = found[row["block"]][1] if row["block"] in found else [np.zeros(0, np.int64)] * 3
                shard = unpacked(row["ids"], row["terms"], row["n_terms"])
                found[row["block"]] = queries[0], search_shard(queries, shard, known, k)
        for block, (query_ids, (query, vec_id, score)) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (block << 32 | query, query_ids[query], vec_id, score)],
                                             ["query", "query_id", "vec_id", "score"])

    queries = usable.where(is_query)
    n_blocks = queries.count() // QUERY_BLOCK + 1
    blocks = stored(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).groupBy("block")
                    .applyInArrow(query_block, "block long, query_ids binary, query_terms binary, query_n_terms int"), "query-blocks")
    # Equal shares of the shards, so that all tasks search equally long.
    candidates = usable.mapInArrow(shards, PACKED).repartition(vectors.sparkSession.sparkContext.defaultParallelism)
    pairs = candidates.hint("shuffle_replicate_nl").crossJoin(blocks)
    found = pairs.mapInArrow(search, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest(corpus_table(spark, folder, "embeddings"), "vec_id % 50 = 0", 5)
