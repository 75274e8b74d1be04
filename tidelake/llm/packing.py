"""Packing documents into sequences of a fixed number of tokens with a grouping genetic algorithm.

Documents are encoded and cut where they exceed a sequence. The pieces are dealt into blocks, each
of which several islands pack on their own. An individual is a set of bins: crossover takes over
the other parent's fullest bins whole, drops the bins that held the same pieces, and puts displaced
pieces where they fit best. Between epochs the best packing of each island moves to the next one.
A block costs at most a part of one sequence more than packing everything at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidelake.llm.tables import corpus_table, stored
from tidelake.llm.token_ids import piece_ids, read_tokenizer

SEQUENCE = 4096
BLOCK_PIECES = 16_384
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 5

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


class Bins:
    """A packing under construction: bins of piece numbers, found by the room they have left."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.members: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while some bin has room r

    def add(self, members: list[int], room: int) -> None:
        self.by_room[room].append(len(self.members))
        self.rooms |= 1 << room
        self.members.append(members)

    def best_fit(self, pieces: list[int]) -> Bins:
        """Put each piece, in the order given, into the bin that it fills most."""
        for i in pieces:
            size = self.sizes[i]
            fitting = self.rooms >> size
            if not fitting:
                self.add([i], self.capacity - size)
                continue
            room = size + (fitting & -fitting).bit_length() - 1
            b = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self.members[b].append(i)
            self.by_room[room - size].append(b)
            self.rooms |= 1 << room - size
        return self


def fills(bins: list[list[int]], sizes: list[int]) -> list[int]:
    return [sum(map(sizes.__getitem__, b)) for b in bins]


def fitness(bins: list[list[int]], sizes: list[int]) -> tuple[int, int]:
    """Fewer bins first, then bins as unevenly filled as can be, which leaves room to use."""
    return -len(bins), sum(f * f for f in fills(bins, sizes))


def crossover(mother: list[list[int]], father: list[list[int]], sizes: list[int], capacity: int,
              share: float, rng: np.random.Generator) -> list[list[int]]:
    """The mother's bins with a share of the father's fullest bins injected whole."""
    full = fills(father, sizes)
    fullest = sorted(range(len(father)), key=full.__getitem__, reverse=True)[:max(1, int(share * len(father)))]
    injected = [father[b] for b in fullest if rng.random() < 0.8]
    taken = {i for b in injected for i in b}
    child, displaced = Bins(sizes, capacity), []
    for b in injected:
        child.add(list(b), capacity - sum(map(sizes.__getitem__, b)))
    for b, fill in zip(mother, fills(mother, sizes)):
        # A bin with a duplicate is dissolved, and so is a poorly filled one now and then.
        if taken.isdisjoint(b) and (fill > 0.98 * capacity or rng.random() < 0.5):
            child.add(list(b), capacity - fill)
        else:
            displaced += [i for i in b if i not in taken]
    return child.best_fit(sorted(displaced, key=sizes.__getitem__, reverse=True)).members


def evolve(sizes: list[int], capacity: int, seeds: list[list[list[int]]], rng: np.random.Generator) -> list[list[int]]:
    """The best packing after some generations; it ends early when no packing can be smaller."""
    least = -(-sum(sizes) // capacity)
    order = np.array(sizes, float)
    population = list(seeds)
    while len(population) < POPULATION:
        noise = rng.uniform(0.9, 1.1, len(sizes)) if population else 1.0
        population.append(Bins(sizes, capacity).best_fit(np.argsort(-order * noise, kind="stable").tolist()).members)
        if len(population[-1]) <= least:
            return population[-1]
    rated = sorted(((fitness(p, sizes), k, p) for k, p in enumerate(population)), reverse=True)
    for g in range(GENERATIONS * POPULATION):
        if -rated[0][0][0] <= least:
            break
        mother, father = (rated[min(rng.integers(len(rated), size=2))][2] for _ in range(2))
        child = crossover(mother, father, sizes, capacity, rng.uniform(0.2, 0.7), rng)
        rated = sorted([*rated, (fitness(child, sizes), POPULATION + g, child)], reverse=True)[:POPULATION]
    return rated[0][2]


def assignment(bins: list[list[int]], n: int) -> bytes:
    out = np.zeros(n, "<i4")
    for b, members in enumerate(bins):
        out[members] = b
    return out.tobytes()


def bins_of(assigned: bytes) -> list[list[int]]:
    bin_of = np.frombuffer(assigned, "<i4")
    order = np.argsort(bin_of, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(bin_of[order])) + 1)]


def pieces_of(docs: DataFrame, spec: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every whole document; null text is only the end id."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(spec)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.text(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 1 else pa.int64())
                                                  for i, c in enumerate(zip(*out))], PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Give each piece a sequence and its place there. Any columns besides ``length`` stay.

    Lengths are from 1 to ``capacity``. An empty table gives an empty one.
    """
    pieces = stored(pieces, "pieces")
    names, schema = pieces.columns, pieces.schema

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, k = [], 0

        def block(rows: pa.Table) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write_table(rows)
            return pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() << 32 | k], pa.int64()),
                pa.array([rows["length"].to_numpy().astype("<i4").tobytes()]),
                pa.array([sink.getvalue().to_pybytes()])], ["block", "sizes", "rows"])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= 2 * BLOCK_PIECES:
                rows = pa.Table.from_batches(held)
                yield block(rows[:BLOCK_PIECES])
                held, k = rows[BLOCK_PIECES:].to_batches(), k + 1
        if any(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    tasks = max(1, pieces.count() // BLOCK_PIECES)
    blocks = stored(pieces.coalesce(tasks).mapInArrow(deal, "block long, sizes binary, rows binary"), "blocks")

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    sizes = np.frombuffer(row["sizes"], "<i4").tolist()
                    seeds = [bins_of(a) for a in (row["best"], row["migrant"]) if a is not None]
                    rng = np.random.default_rng([row["block"], row["island"], number])
                    bins = evolve(sizes, capacity, seeds, rng)
                    yield pa.RecordBatch.from_pylist([{
                        "block": row["block"], "island": row["island"], "sizes": row["sizes"], "bins": len(bins),
                        "best": assignment(bins, len(sizes))}], schema=pa.schema([
                            ("block", pa.int64()), ("island", pa.int32()), ("sizes", pa.binary()),
                            ("bins", pa.int32()), ("best", pa.binary())]))
        return run

    nothing = F.lit(None).cast("binary")
    state = blocks.select("block", "sizes", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          nothing.alias("best"), nothing.alias("migrant"))
    ring = Window.partitionBy("block").orderBy("island")  # a row for each island
    for number in range(EPOCHS):
        if number:
            last = F.last("best").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            state = state.withColumn("migrant", F.coalesce(F.lag("best").over(ring), last))
        state = state.repartition(F.col("block"), F.col("island")).mapInArrow(
            epoch(number), "block long, island int, sizes binary, bins int, best binary")
    best = state.groupBy("block").agg(F.min_by("best", F.struct("bins", "island")).alias("best"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = pa.ipc.open_stream(row["rows"]).read_all().combine_chunks()
                bin_of, size = np.frombuffer(row["best"], "<i4"), rows["length"].to_numpy()
                order = np.argsort(bin_of, kind="stable")
                before = np.cumsum(size[order]) - size[order]
                first = np.r_[True, np.diff(bin_of[order]) != 0]
                offset = np.empty(len(size), np.int64)
                offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
                sequence = (row["block"] >> 32 << 40) + ((row["block"] & 0xFFFFFFFF) << 20) + bin_of.astype(np.int64)
                yield from (rows.append_column("sequence_id", pa.array(sequence))
                            .append_column("offset", pa.array(offset)).to_batches())

    fields = ", ".join(f"`{n}` {schema[n].dataType.simpleString()}" for n in names)
    return (blocks.select("block", "rows").join(best, "block")
            .mapInArrow(placed, f"{fields}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their sequence and place."""
    docs = corpus_table(spark, folder, "documents")
    return pack(pieces_of(docs, read_tokenizer("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE))
