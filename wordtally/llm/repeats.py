"""Passages that occur more than once, found by prefix doubling over byte positions.

Two positions that start the same 2k bytes start the same k bytes, and so do the positions k
further on. So positions are ranked by their first 100 bytes, those alone with their rank drop
out, and pairs of ranks, 100 bytes apart, rank the others by 200 bytes. Ranks are 64-bit hashes,
so equal strings get equal ranks wherever they are worked out.

The first round needs few positions. Every 200-byte string is represented by one of its 100-byte
parts, the one with the lowest hash (the leftmost of equals), which is the same wherever the string
occurs. Neighbouring strings mostly share it: a run of them has one anchor. A run whose anchor is
found nowhere else holds no repeat; equal runs with equal surroundings are repeats as a whole; only
the strings of the other runs go to the second round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8
from wordtally.llm.blobs import bucket, buckets_of, marked, pack, unpack
from wordtally.llm.hashing import BYTE_VALUE, INVERSE, U, mix, parts_by_bytes, powers, prefix_hashes, text_bytes
from wordtally.sources.tables import read_table

#: Texts are worked on in pieces of at most this many string starts.
PIECE = 1 << 18
#: Bits of a position within a piece.
PLACE = U((1 << 22) - 1)
SURE, OPEN = 0, 1


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), given the prefix sums of the bytes."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(rows, width)
    before = np.minimum.accumulate(padded, axis=1).reshape(-1)
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into pieces that hold every string of ``length`` bytes once.

    Yields groups of pieces: their bytes in a row, where each starts there, the row in the batch
    and the place in the text of each. Texts that are shorter than ``length`` are left out.
    """
    data, at = text_bytes(batch["text"])
    group, size = [], 0
    for row in np.flatnonzero(np.diff(at) >= length):
        for start in range(0, at[row + 1] - at[row] - length + 1, PIECE):
            part = data[at[row] + start : min(at[row + 1], at[row] + start + PIECE + length - 1)]
            if size + len(part) > 2 * PIECE and group:
                yield _grouped(group)
                group, size = [], 0
            group.append((part, row, start))
            size += len(part)
    if group:
        yield _grouped(group)


def _grouped(group: list[tuple[np.ndarray, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    parts, rows, starts = zip(*group, strict=True)
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array(rows), np.array(starts)


def anchored_runs(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with a common anchor.

    Returns the first and last start of each run, the hash of the anchor and that of the run.
    """
    half = length // 2
    sums = prefix_hashes(BYTE_VALUE[data])
    here = np.arange(len(data) + 1)
    seeds = range_hashes(sums, here[:-half], here[half:])
    lowest = lowest_in_window((seeds & ~PLACE) | here[:-half].astype(U), length - half + 1)
    anchor = (lowest & PLACE).astype(np.int64)
    starts = np.flatnonzero(here[: len(anchor)] <= np.repeat(at[1:] - length, np.diff(at))[: len(anchor)])
    anchor = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first, anchor = starts[new], anchor[new]
    last = starts[np.r_[np.flatnonzero(new)[1:], len(starts)] - 1]
    shape = (last - first).astype(U) * BYTE_VALUE[0] + (anchor - first).astype(U) * BYTE_VALUE[1]
    return first, last, seeds[anchor], mix(range_hashes(sums, first, last + length) + shape)


def _by_document(kind: int, keys: np.ndarray, first: np.ndarray, *others: np.ndarray) -> pa.Table:
    """Runs packed per document: key, runs (first start and other columns, unsigned 32-bit) and kind."""
    order = np.lexsort((first, keys))
    keys, runs = keys[order], np.stack([c[order] for c in (first, *others)], 1).astype(np.uint32)
    names, starts = np.unique(keys, return_index=True)
    packed = [runs[a:b].tobytes() for a, b in zip(starts, np.append(starts, len(keys))[1:], strict=True)]
    return pa.table({"key": names, "runs": pa.array(packed, pa.binary()), "kind": np.full(len(names), kind, np.int32)})


RUNS = "key long, runs binary, kind int"


def _first_round(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """Runs of surely repeated strings, and runs with strings for the second round."""

    def shed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_bytes(batch, "text", 4 * PIECE):
                key, found = part["key"].to_numpy(), []
                for data, at, row, start in pieces(part, length):
                    first, last, seed, run = anchored_runs(data, at, length)
                    piece = np.searchsorted(at, first, "right") - 1
                    found.append((seed, run, key[row[piece]], start[piece] + first - at[piece], last - first))
                if found:
                    seed, run, key, first, more = map(np.concatenate, zip(*found, strict=True))
                    # Anchors have low hashes, which would all fall into the first buckets.
                    yield pack(bucket(mix(seed), buckets), seeds=seed.astype(np.uint32), runs=run, keys=key,
                               firsts=first.astype(np.uint32), more=more.astype(np.uint16))

    def meet(table: pa.Table) -> pa.Table:
        seeds, runs, keys = unpack(table, "seeds", np.uint32), unpack(table, "runs", U), unpack(table, "keys", np.int64)
        first = unpack(table, "firsts", np.uint32).astype(np.int64)
        last = first + unpack(table, "more", np.uint16)
        order = np.lexsort((runs, seeds))
        seeds, runs, keys, first, last = (c[order] for c in (seeds, runs, keys, first, last))
        new_seed = np.r_[True, seeds[1:] != seeds[:-1]]
        new_run = new_seed | np.r_[True, runs[1:] != runs[:-1]]
        count = lambda new: np.diff(np.r_[np.flatnonzero(new), len(new)])[np.cumsum(new) - 1]
        same_seed, same_run = count(new_seed), count(new_run)
        sure = same_run > 1
        # One run speaks for all that equal it.
        asked = (same_seed > same_run) & new_run
        return pa.concat_tables([
            _by_document(SURE, keys[sure], first[sure], last[sure]),
            _by_document(OPEN, keys[asked], first[asked], last[asked], np.full(asked.sum(), table["bucket"][0].as_py()))])

    return (
        rows.mapInArrow(shed, "bucket long, seeds binary, runs binary, keys binary, firsts binary, more binary")
        .groupBy("bucket").applyInArrow(meet, RUNS)
    )


def _second_round(rows: DataFrame, length: int) -> DataFrame:
    """Repeated strings among those of the given runs; ``rows`` has key, text and runs.

    Equal strings have equal anchors, so a run's strings stay together in the bucket of its anchor.
    """
    half = length // 2

    def shed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_bytes(batch, "text", 2 * PIECE):
                found = []
                data, at = text_bytes(part["text"])
                for row, (key, lists) in enumerate(zip(part["key"].to_pylist(), part["runs"].to_pylist(), strict=True)):
                    text = data[at[row] : at[row + 1]]
                    for first, last, home in np.frombuffer(b"".join(lists), np.uint32).reshape(-1, 3).astype(np.int64):
                        sums = prefix_hashes(BYTE_VALUE[text[first : last + length]])
                        here = np.arange(len(sums))
                        rank = range_hashes(sums, here[:-half], here[half:])
                        pair = mix(rank[:-half] * BYTE_VALUE[2] + rank[half:] * BYTE_VALUE[3])
                        found.append((np.full(len(pair), home), pair, np.full(len(pair), key), first + here[: len(pair)]))
                if found:
                    home, pair, key, start = map(np.concatenate, zip(*found, strict=True))
                    yield pack(home, pairs=pair, keys=key, starts=start.astype(np.uint32))

    def meet(table: pa.Table) -> pa.Table:
        pairs, keys = unpack(table, "pairs", U), unpack(table, "keys", np.int64)
        starts = unpack(table, "starts", np.uint32)
        order = np.argsort(pairs)
        pairs = pairs[order]
        same = np.r_[False, pairs[1:] == pairs[:-1], False]
        again = order[same[1:] | same[:-1]]
        again = again[np.lexsort((starts[again], keys[again]))]
        keys, starts = keys[again], starts[again].astype(np.int64)
        new = np.r_[True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)][: len(keys)]
        return _by_document(SURE, keys[new], starts[new], starts[np.r_[new[1:], True][: len(keys)]])

    return (
        rows.mapInArrow(shed, "bucket long, pairs binary, keys binary, starts binary")
        .groupBy("bucket").applyInArrow(meet, RUNS)
    )


def remove_repeats(documents: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Cut out every byte that lies in a string of ``length`` bytes found anywhere else as well.

    Texts are taken as UTF-8. The other place may be in the same document and may overlap; all
    places lose the string, and all strings are judged on the texts as given. Returns the input's
    rows and columns with kept (the remaining bytes) and spans (removed runs, as an array of start
    and end in bytes), which replace columns of those names. Null and empty texts keep nothing and
    lose nothing; repeated rows are repeats of each other. ``length`` is even, 65,000 at most. With
    ``whole_characters`` a character that loses a byte goes as a whole.
    """
    buckets = buckets_of(documents)
    # Other columns travel in a struct, so their names can't clash with those used here.
    others = F.struct(*(c for c in documents.columns if c not in ("text", "kept", "spans"))).alias("others")
    keyed = documents.select("text", others, F.xxhash64("doc_id", "text").alias("_key"))
    rows = keyed.select(F.col("_key").alias("key"), "text")
    per_key = lambda runs: runs.groupBy("key").agg(F.collect_list("runs").alias("runs"))
    first = _first_round(rows, length, buckets).checkpoint()
    asked = per_key(first.where(F.col("kind") == OPEN))
    asking = marked(rows, asked, "key").where("marked").drop("marked").dropDuplicates(["key"])
    second = _second_round(asking.join(asked, "key").select("key", "text", "runs"), length)
    repeats = per_key(first.where(F.col("kind") == SURE).union(second)).withColumnRenamed("key", "_key").checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for part in parts_by_bytes(batch, "text", 2 * PIECE):
                data, at = text_bytes(part["text"])
                for row, lists in enumerate(part["runs"].to_pylist()):
                    text = data[at[row] : at[row + 1]]
                    runs = np.frombuffer(b"".join(lists or []), np.uint32).reshape(-1, 2).astype(np.int64)
                    depth = np.zeros(len(text) + 1, np.int64)
                    np.add.at(depth, runs[:, 0], 1)
                    np.add.at(depth, runs[:, 1] + length, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    if whole_characters and len(text):
                        character = np.cumsum((text & 0xC0) != 0x80) - 1
                        gone = (np.bincount(character, gone) > 0)[character]
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                    kept.append(text[~gone].tobytes())
                    spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            out = batch.drop_columns(["runs", "kept", "spans"])
            yield (out.append_column("kept", pa.array(kept, pa.binary()))
                   .append_column("spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))))

    whole = marked(keyed, repeats, "_key").withColumns({
        "kept": F.coalesce(F.col("text"), F.lit("")).cast("binary"),
        "spans": F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")})
    with_runs = whole.where("marked").join(repeats, "_key", "left")
    clean = whole.where("not marked").drop("_key", "marked")
    found = with_runs.select("text", "others", "kept", "spans", "runs").mapInArrow(cut, clean.schema).union(clean)
    columns = (F.col(c) if c == "text" else F.col("others")[c].alias(c) for c in documents.drop("kept", "spans").columns)
    return found.select(*columns, "kept", "spans")


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """The documents with their texts cut by `remove_repeats`; other columns stay as they are.

    A character that is cut in part goes as a whole. A null text stays null.
    """
    text = F.when(F.col("text").isNotNull(), decode_utf8(F.col("kept")))
    return remove_repeats(documents, length, whole_characters=True).withColumn("text", text).select(documents.columns)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What the documents table keeps without its repeated 200-byte passages."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
