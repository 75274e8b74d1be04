"""Removal of passages of at least 100 bytes that occurred before.

Every byte position starts a suffix, and suffixes are ordered only as far as the first 100 bytes, by
a radix sort that takes the most significant digit first. The first digit of a suffix is the
selected 40-byte gram of its window: the one with the smallest hash, which neighbouring suffixes
share, so they travel as one segment. Segments alone with their digit are done, and so are those
equal to an earlier one. The second pass orders what is left by the whole window. Suffixes then
equal to an earlier one start a repeated passage. Strings count as equal if their digits and a
64-bit hash of all their bytes agree.

Each task first settles what it can among its own documents, so that a passage found in many
documents sends one row from each task at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidelake.llm.shingles import mixed, smallest
from tidelake.llm.tables import corpus_table, stored

LENGTH = 100
GRAM = 40
SUFFIXES = LENGTH - GRAM + 1  # grams in a window
PIECE = 1 << 20
BUCKET_BYTES = 8 << 20
SLICE_BYTES = 6 << 20
BASE = 0xC6A4A7935BD1E995
NO_ID = -(1 << 63)

ALONE, PARTLY, REPEATED, UNSETTLED = range(4)
TRAVELLING = ["digit", "body", "doc", "tag", "start", "count", "state"]
TYPES = dict(zip(TRAVELLING, ["<u8", "<u8", "<i8", "<i4", "<u4", "<u4", "u1"]))
BUCKETS = "bucket int, " + ", ".join(f"{c} binary" for c in TRAVELLING)
SPANS = "doc_id long, tag int, span long"


def changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the one before in any column, the first row included."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def joined(left: np.ndarray, right: np.ndarray, at: int, length: int) -> np.ndarray:
    """Hashes of strings made of a left part and a right part of ``length`` bytes, ``at`` bytes on."""
    right = right[at:]
    return left[:len(right)] * np.uint64(pow(BASE, length, 1 << 64)) + right[:len(left)]


def window_hashes(data: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the gram and of the 100-byte window that start at each position; each seed gives others."""
    one = np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64)[data]
    powers = {1: one}
    for n in (1, 2, 4, 8, 16, 32):
        powers[2 * n] = joined(powers[n], powers[n], n, n)
    gram = joined(powers[32], powers[8], 32, 8)
    window = joined(joined(powers[64], powers[32], 64, 32), powers[4], 96, 4)
    return mixed(gram), mixed(window)


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts together, and the text, offset and position of every window in them.

    Long texts come in pieces that overlap by a window, so memory stays bounded.
    """
    held, size = [], 0
    for i, text in enumerate(texts):
        for base in range(0, len(text) - LENGTH + 1, PIECE):
            held.append((i, base, text[base:base + PIECE + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                yield _together(held)
                held, size = [], 0
    if held:
        yield _together(held)


def _together(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts = np.array([len(p) - LENGTH + 1 for _, _, p in held])
    starts = np.cumsum([0, *(len(p) for _, _, p in held[:-1])])
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.frombuffer(b"".join(p for _, _, p in held), np.uint8), np.repeat([i for i, _, _ in held], counts),
            np.repeat([b for _, b, _ in held], counts) + within, np.repeat(starts, counts) + within)


def holds_twice(gram: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Windows in which the selected gram stands more than once. Such windows may repeat each other."""
    edge = np.zeros(SUFFIXES - 1, np.uint64)
    selected = np.flatnonzero(~smallest(~np.r_[edge, digits, edge], SUFFIXES) == gram)
    value = gram[selected]
    twice = np.flatnonzero((value[1:] == value[:-1]) & (np.diff(selected) < SUFFIXES))
    edges = np.zeros(len(digits) + 1, np.int64)
    np.add.at(edges, np.maximum(selected[twice + 1] - SUFFIXES + 1, 0), 1)
    np.add.at(edges, np.minimum(selected[twice] + 1, len(digits)), -1)
    return np.cumsum(edges[:-1]) > 0


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with a bounded number of text bytes, or a single text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["data"]).to_numpy(zero_copy_only=False).astype(np.int64))
        edges = np.flatnonzero(changes(ends // SLICE_BYTES))
        for begin, end in zip(edges, np.r_[edges[1:], len(ends)]):
            yield batch.slice(begin, end - begin)


def segments(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Runs of neighbouring suffixes that select the same gram at the same place; ``body`` hashes all that their windows cover.

    A suffix whose window holds its digit twice is a run of its own.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for data, text, offset, position in pieces(texts):
        gram, window = window_hashes(data)
        digits = smallest(gram, SUFFIXES)
        digit, window, tied = digits[position], window[position], holds_twice(gram, digits)[position]
        # Where the selected gram is a window's first, the next window selects another, though it may be equal.
        last = gram[position] == digit
        new = np.r_[True, last[:-1] | (digit[1:] != digit[:-1]) | (position[1:] != position[:-1] + 1) | tied[1:] | tied[:-1]]
        first = np.flatnonzero(new)
        run = np.arange(len(new)) - np.repeat(first, np.diff(np.r_[first, len(new)]))
        # Up to 101 windows, the first and the last one cover the whole run.
        first = np.flatnonzero(run % (LENGTH + 1) == 0)
        count = np.diff(np.r_[first, len(new)])
        body = mixed(window[first] * np.uint64(3) + mixed(window[first + count - 1] + count.astype(np.uint64)))
        found.append((digit[first], body, text[first], offset[first], count))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
    return dict(zip(["digit", "body", "text", "start", "count"], columns))


def windows(texts: list[bytes], spans: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Every suffix of the unsettled spans, with one hash of its window as digit and another as body."""
    found = []
    for data, text, offset, position in pieces(texts):
        wanted = np.zeros(len(offset), bool)
        for i in np.unique(text):
            here = np.flatnonzero(text == i)
            begin, count, state = unpacked(spans[i])
            edges = np.zeros(len(here) + 1, np.int64)
            low = offset[here[0]]
            begin, count = begin[state == UNSETTLED], count[state == UNSETTLED]
            np.add.at(edges, np.clip(begin - low, 0, len(here)), 1)
            np.add.at(edges, np.clip(begin + count - low, 0, len(here)), -1)
            wanted[here] = np.cumsum(edges[:-1]) > 0
        if wanted.any():
            window, body = (window_hashes(data, seed)[1][position[wanted]] for seed in (3, 4))
            found.append((window, body, text[wanted], offset[wanted]))
    digit, body, text, start = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return {"digit": digit.astype(np.uint64), "body": body.astype(np.uint64), "text": text, "start": start,
            "count": np.ones(len(text), np.int64)}


def settle(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by digit, body and place. Gives the state of each row, and whether its digit has other bodies.

    A row is REPEATED if an equal one stands earlier, UNSETTLED if only its digit recurs, with
    another body, and ALONE otherwise. A row marked PARTLY stands for several bodies.
    """
    order = np.lexsort((rows["start"], rows["tag"], rows["doc"], rows["body"], rows["digit"]))
    digit, body, doc, tag, start, known = (rows[c][order] for c in ("digit", "body", "doc", "tag", "start", "state"))
    new_digit, new_body = changes(digit), changes(digit, body)
    first = np.maximum.accumulate(np.where(new_body, np.arange(len(order)), 0))
    later = (doc != doc[first]) | (tag != tag[first]) | (start != start[first])
    group = np.cumsum(new_digit) - 1
    bodies = np.bincount(group, new_body)[group] > 1
    bodies |= (np.bincount(group, known == PARTLY)[group] > 0) & (np.bincount(group)[group] > 1)
    state, several = np.empty(len(order), np.uint8), np.empty(len(order), bool)
    state[order] = np.where(later, REPEATED, np.where(bodies, UNSETTLED, ALONE))
    several[order] = bodies
    return state, several


def span_rows(rows: dict[str, np.ndarray], state: np.ndarray) -> pa.Table:
    """Repeated and unsettled rows: start, number of suffixes and state in one number."""
    at = np.flatnonzero(state >= REPEATED)
    value = rows["start"][at].astype(np.int64) << 31 | rows["count"][at].astype(np.int64) << 2 | state[at]
    return pa.table({"doc_id": rows["doc"][at], "tag": pa.array(rows["tag"][at], pa.int32()), "span": value})


def unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans >> 31, spans >> 2 & (1 << 29) - 1, spans & 3


def neighbours_together(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Settled rows, with those that follow on each other in the same state made one."""
    at = np.flatnonzero(rows["state"] >= REPEATED)
    at = at[np.lexsort((rows["start"][at], rows["tag"][at], rows["doc"][at]))]
    kept = {c: rows[c][at] for c in TRAVELLING}
    # Neighbours have the same start once the rows before them are taken off.
    before = np.cumsum(kept["count"]) - kept["count"]
    first = np.flatnonzero(changes(kept["doc"], kept["tag"], kept["state"], kept["start"].astype(np.int64) - before))
    count = np.add.reduceat(kept["count"], first) if len(first) else kept["count"]
    return {c: v[first] for c, v in kept.items()} | {"count": count}


def in_buckets(rows: dict[str, np.ndarray], doc: np.ndarray, tag: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """What one batch sends on: a row for each digit, and what is settled already."""
    rows = rows | {"doc": doc[rows["text"]], "tag": tag[rows["text"]], "state": np.zeros(len(rows["text"]), np.uint8)}
    state, several = settle(rows)
    order = np.lexsort((rows["start"], rows["tag"], rows["doc"], state == REPEATED, rows["digit"]))
    digit = rows["digit"][order]
    envoy = order[changes(digit)]
    # The earliest row of a digit tells other tasks about it; one with several bodies is unsettled here.
    told = {c: rows[c][envoy] for c in TRAVELLING}
    told["state"] = np.where(several[envoy], PARTLY, ALONE)
    kept = neighbours_together(rows | {"state": state})
    done = kept["doc"]
    kept["digit"] = np.zeros(len(done), np.uint64)
    kept["body"] = np.zeros(len(done), np.uint64)
    bucket = np.r_[told["digit"] % np.uint64(n_buckets), mixed(kept["doc"].astype(np.uint64)) % np.uint64(n_buckets)].astype(int)
    sent = {c: np.r_[told[c], kept[c]].astype(TYPES[c]) for c in TRAVELLING}
    order = np.lexsort((sent["start"], sent["tag"], sent["doc"], bucket))
    edges = np.flatnonzero(changes(bucket[order]))
    parts = {c: [v.tobytes() for v in np.split(sent[c][order], edges[1:])][:len(edges)] for c in TRAVELLING}
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][edges], pa.int32()),
                                       *(pa.array(parts[c], pa.binary()) for c in TRAVELLING)], ["bucket", *TRAVELLING])


def settle_bucket(found: pa.Table) -> pa.Table:
    rows = {c: np.frombuffer(b"".join(found[c].to_pylist()), TYPES[c]) for c in TRAVELLING}
    done = rows["state"] >= REPEATED
    open_rows = {c: v[~done] for c, v in rows.items()}
    state = rows["state"].copy()
    if len(open_rows["doc"]):
        settled = settle(open_rows)[0]
        # Rows that stand for several bodies are unsettled already, where they came from.
        state[~done] = np.where(open_rows["state"] == PARTLY, ALONE, settled)
    return span_rows(rows, state)


def removed_runs(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes that repeated windows cover."""
    begin, count, state = unpacked(spans)
    begin, end = begin[state == REPEATED], (begin + count + LENGTH - 1)[state == REPEATED]
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order]) if len(order) else end
    first = np.r_[True, begin[1:] > end[:-1]] if len(begin) else np.zeros(0, bool)
    return begin[first], end[np.r_[np.flatnonzero(first)[1:] - 1, len(end) - 1]] if len(begin) else end


def whole_characters(data: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs without the characters of which they hold only a part."""
    inside = np.r_[np.frombuffer(data, np.int8) < -64, False]  # continuation bytes of UTF-8
    for _ in range(3):
        begin, end = begin + inside[begin], end - inside[end]
    return begin, end


def kept_bytes(data: bytes, spans: np.ndarray, whole: bool) -> tuple[int, int, bytes]:
    """Removed bytes, number of removed runs, and what remains."""
    begin, end = removed_runs(spans)
    if whole:
        begin, end = whole_characters(data, begin, end)
    edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(data)]
    return int((end - begin).sum()), len(begin), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def unchanged(kept: bytes) -> bytes:
    return kept


def remove_repeats(docs: DataFrame, whole: bool = False, finish: Callable[[bytes], bytes] = unchanged) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text).

    The result has n_bytes, n_removed, n_spans, what ``finish`` makes of the remaining bytes as
    data, and the other columns as the struct ``row``. A byte goes if it lies in a string of 100 bytes that also starts earlier:
    in a smaller doc_id, or in the same text further up. With ``whole``, characters stay that lie
    only in part in such strings. Null counts as empty, and a null id comes first. Equal rows count
    as one document, and rows that share an id but not the text as several, in a fixed order.
    """
    tag = F.pmod(F.xxhash64("text"), F.lit(1 << 31)).cast("int")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), tag.alias("tag"),
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"),
                        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = size // BUCKET_BYTES + 1

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield in_buckets(segments(batch["data"].to_pylist()), batch["doc_id"].to_numpy(), batch["tag"].to_numpy(), n_buckets)

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [np.frombuffer(s, "<i8") for s in batch["spans"].to_pylist()]
            yield in_buckets(windows(batch["data"].to_pylist(), spans), batch["doc_id"].to_numpy(), batch["tag"].to_numpy(), n_buckets)

    def spans_of(sent: DataFrame) -> DataFrame:
        spans = sent.groupBy("bucket").applyInArrow(settle_bucket, SPANS)
        return spans.groupBy("doc_id", "tag").agg(F.collect_list("span").alias("found"))

    def apply(last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                out = []
                for doc_id, tag_, data, found, before in zip(*(batch[c].to_pylist() for c in ("doc_id", "tag", "data", "found", "before"))):
                    spans = np.concatenate([np.array(found or (), "<i8"), np.frombuffer(before or b"", "<i8")])
                    if not last and (spans & 3 == UNSETTLED).any():
                        out.append((doc_id, tag_, len(data), None, None, data, spans.tobytes()))
                    else:
                        *counts, kept = kept_bytes(data, spans, whole)
                        out.append((doc_id, tag_, len(data), *counts, finish(kept), None))
                if out:
                    types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
                    yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*out), types)), batch["row"]],
                                                     result.names)
        return run

    result = StructType([*StructType.fromDDL(
        "doc_id long, tag int, n_bytes long, n_removed long, n_spans long, data binary, spans binary").fields,
        texts.schema["row"]])
    first = spans_of(texts.mapInArrow(first_pass, BUCKETS))
    state = stored(texts.join(first, ["doc_id", "tag"], "left").withColumn("before", F.lit(None).cast("binary"))
                   .mapInArrow(apply(False), result), "passages")
    partly = state.where("spans is not null").select("doc_id", "tag", "data", "spans", "row")
    second = spans_of(partly.mapInArrow(second_pass, BUCKETS))
    finished = (partly.withColumnRenamed("spans", "before").join(second, ["doc_id", "tag"], "left")
                .mapInArrow(apply(True), result))
    return state.where("spans is null").union(finished).drop("doc_id", "tag", "spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from the texts, and n_chars to match where there is one."""
    text = F.decode("data", "UTF-8")
    known = {"text": text, "n_chars": F.length(text).cast("long")}
    return remove_repeats(docs, whole=True).select(*(known.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def digest(kept: bytes) -> bytes:
    return sha256(kept).digest()


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, and a digest of what remains."""
    return (remove_repeats(corpus_table(spark, folder, "documents"), finish=digest)
            .select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("data")).alias("kept_sha256")))
