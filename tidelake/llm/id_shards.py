"""Token ids in shards with constant-time access by document key.

A shard is one row: the raw ids of a run of documents in key order, and a minimal perfect hash
index over their keys. A key's hash names a bucket, the bucket's pilot sends the key to a slot of
its own, and the slot holds the key's fingerprint and the place of its ids. Spark writes shards as
Parquet, so any store that Spark reads will do.

Keys are document ids. Rows that repeat an id are numbered from 0, and the number belongs to the
key; a null id is a key like any other and comes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table, stored
from tidelake.llm.token_ids import piece_ids, read_tokenizer

SHARD_IDS = 2_000_000
KEYS_PER_BUCKET = 4
MASK = (1 << 64) - 1
NO_ID = -(1 << 63)

SHARD_SCHEMA = """part int, first_id long, last_id long, before long, n_ids long, width int, ids binary, keys binary,
    pilots binary, fingerprints binary, offsets binary"""


def mixed(x: int) -> int:
    """A 64-bit hash of an integer, every bit of which depends on all of its bits."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & MASK
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & MASK
    return x ^ (x >> 31)


def key_hash(doc_id: int, repeat: int) -> int:
    return mixed((mixed(doc_id & MASK) + repeat * 0x9E3779B97F4A7C15) & MASK)


def slot_of(h: int, pilot: int, n: int) -> int:
    return mixed(h ^ (pilot * 0x9E3779B97F4A7C15 & MASK)) % n


def build_index(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pilots per bucket and the slot of each key; n distinct keys fill n slots exactly."""
    n = len(hashes)
    members: list[list[int]] = [[] for _ in range(n // KEYS_PER_BUCKET + 1)]
    for i, h in enumerate(hashes):
        members[h % len(members)].append(i)
    pilots, slots, taken = np.zeros(len(members), np.uint32), np.zeros(n, np.int64), bytearray(n)
    for b in sorted(range(len(members)), key=lambda b: -len(members[b])):
        pilot = 0
        while members[b]:
            found = [slot_of(hashes[i], pilot, n) for i in members[b]]
            if len(set(found)) == len(found) and not any(taken[s] for s in found):
                for i, s in zip(members[b], found):
                    slots[i], taken[s] = s, 1
                pilots[b] = pilot
                break
            pilot += 1
    return pilots, slots


def make_shard(part: int, before: int, keys: list[tuple[int, int]], texts_ids: list[bytes]) -> dict:
    """A shard row of documents given in key order; ``before`` counts the part's earlier ids."""
    hashes = [key_hash(*k) for k in keys]
    pilots, slots = build_index(hashes)
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    ends = np.cumsum([len(t) // 4 for t in texts_ids])
    fingerprints, offsets = np.zeros(len(keys), "<u4"), np.zeros((len(keys), 2), "<i8")
    fingerprints[slots] = [h >> 32 for h in hashes]
    offsets[slots] = np.column_stack([ends - [len(t) // 4 for t in texts_ids], ends])
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return {"part": part, "first_id": keys[0][0], "last_id": keys[-1][0], "before": before, "n_ids": len(ids),
            "width": width, "ids": ids.astype(f"<u{width}").tobytes(), "keys": np.array(keys, "<i8").tobytes(),
            "pilots": pilots.astype("<u4").tobytes(), "fingerprints": fingerprints.tobytes(), "offsets": offsets.tobytes()}


class Shard:
    """Constant-time access to the ids of one shard row."""

    def __init__(self, row: dict):
        self.row = row
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.keys = np.frombuffer(row["keys"], "<i8").reshape(-1, 2)
        self.pilots = np.frombuffer(row["pilots"], "<u4").tolist()
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4").tolist()
        self.offsets = np.frombuffer(row["offsets"], "<i8").reshape(-1, 2).tolist()

    def place(self, doc_id: int, repeat: int = 0) -> tuple[int, int] | None:
        """First and last position of a document's ids; None if the shard hasn't got it."""
        h = key_hash(doc_id, repeat)
        slot = slot_of(h, self.pilots[h % len(self.pilots)], len(self.offsets))
        return tuple(self.offsets[slot]) if self.fingerprints[slot] == h >> 32 else None


def write_shards(docs: DataFrame, name: str, spec: str, end_id: int) -> DataFrame:
    """Encode whole texts in key order into a stored table of shards; null text is only the end id."""
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_ids(spec), TaskContext.get().partitionId()
        keys, ids, size, before, last = [], [], 0, 0, (None, 0)

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([make_shard(part, before, keys, ids)], schema=SHARD_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_id = NO_ID if doc_id is None else doc_id
                last = (doc_id, last[1] + 1 if doc_id == last[0] else 0)
                keys.append(last)
                ids.append(encoder.text(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= SHARD_IDS:
                    yield full()
                    keys, ids, size, before = [], [], 0, before + size
        if keys:
            yield full()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(shards, SHARD_SCHEMA), name)


SHARD_ARROW = pa.schema([(c, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                         for c, t in (x.split() for x in SHARD_SCHEMA.split(","))])


def fetch(shards: DataFrame, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key, reading only the shards whose range may hold them."""
    found: dict[int, np.ndarray] = {}
    for doc_id in doc_ids:
        for row in shards.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).toLocalIterator():
            shard = Shard(row.asDict())
            if place := shard.place(doc_id):
                found[doc_id] = shard.ids[slice(*place)]
    return found


def read_documents(shards: DataFrame) -> DataFrame:
    """Place and checksum of every document's ids, each found by its key in the stored shards."""
    # One row for each writing task, so the table that is broadcast stays small.
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    starts, total = [], 0
    for part, n in sorted((r["part"], r["n"]) for r in totals):
        starts.append((part, total))
        total += n
    base = shards.sparkSession.createDataFrame(starts, "part int, base long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, out = Shard(row), []
                for doc_id, repeat in shard.keys.tolist():
                    begin, end = shard.place(doc_id, repeat)
                    out.append((None if doc_id == NO_ID else doc_id, row["base"] + row["before"] + begin, end - begin,
                                zlib.crc32(shard.ids[begin:end].astype("<u4"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.join(F.broadcast(base), "part")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, as read back from newly written id shards."""
    docs = corpus_table(spark, folder, "documents")
    return read_documents(write_shards(docs, "id-shards", read_tokenizer("byte_bpe_50k.json"), end_id=2))
