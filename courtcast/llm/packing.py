"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents of one length are interchangeable, so the plan is made on how many
documents have each length, which stays small however many documents there
are. It follows the linear grouping scheme: long lengths are rounded up within
groups of equal cardinality, good configurations of the few rounded sizes are
laid out, the actual lengths take the places of the rounded ones, and short
documents then go where they fit best. Every document finds its place from its
length and its rank among documents of that length.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.storage import stored
from courtcast.llm.tokens import PieceEncoder

CAPACITY = 4096
GROUPS = 64
SMALL_SHARE = 8


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(key, piece, start, length, ids_crc32)``: the tokens of every document
    with ``end_id`` at the end, cut every ``capacity`` tokens. Null and empty
    texts give one piece with just ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = PieceEncoder.shared(shared.value), 4 * capacity
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                rows: list[tuple] = []
                for n, t in enumerate(part.column(1).to_pylist()):
                    ids = encoder.encode(t) + struct.pack("<I", end_id)
                    rows += [(n, p, at // 4, len(cut := ids[at:at + width]) // 4, zlib.crc32(cut))
                             for p, at in enumerate(range(0, len(ids), width))]
                of, *columns = zip(*rows, strict=True)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), *map(pa.array, columns, types)], names)

    names = [key, "piece", "start", "length", "ids_crc32"]
    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def _best_fill(sizes: list[int], left: list[int], room: int) -> list[int]:
    """Positions of ``sizes`` (with repeats, at most ``left`` of each) whose sum
    comes nearest to ``room`` without exceeding it."""
    reached = {0: (-1, -1)}  # sum: (position added last, sum before)
    for i, size in enumerate(sizes):
        if not left[i] or size > room:
            continue
        layer = list(reached)
        for _ in range(min(left[i], room // size)):
            layer = [t for s in layer if (t := s + size) <= room and t not in reached and
                     reached.setdefault(t, (i, s)) is not None]
            if not layer:
                break
        if room in reached:
            break
    at, chosen = max(reached), []
    while at:
        i, at = reached[at]
        chosen.append(i)
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple]:
    """Where the documents of each length go: rows ``(length, first rank, per
    sequence, first sequence, offset)``. From its first rank on, a row puts
    ``per sequence`` documents next to each other into every sequence from
    ``first sequence`` on, until the length's next row takes over."""
    places: list[tuple] = []
    used: dict[int, int] = defaultdict(int)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of (first sequence, number)
    open_rooms: list[int] = []
    sequences = 0

    def place(length: int, number: int, each: int, first: int, offset: int) -> None:
        places.append((length, used[length], each, first, offset))
        used[length] += number

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if not rooms[room]:
                insort(open_rooms, room)
            rooms[room].append((first, number))

    large = sorted((n for n in counts if n > capacity // SMALL_SHARE), reverse=True)
    # Groups of equal cardinality; a group's runs of actual lengths, longest first, and its rounded size.
    per_group = max(-(-sum(counts[n] for n in large) // groups), 1)
    runs: list[list[list[int]]] = [[]]
    free = per_group
    for n in large:
        number = counts[n]
        while number:
            if not free:
                runs.append([])
                free = per_group
            take = min(number, free)
            runs[-1].append([n, take])
            number, free = number - take, free - take
    sizes = [r[0][0] for r in runs if r]
    left = [sum(k for _, k in r) for r in runs if r]

    for biggest in range(len(sizes)):
        while left[biggest]:
            left[biggest] -= 1
            fill = [biggest, *_best_fill(sizes, left, capacity - sizes[biggest])]
            left[biggest] += 1
            need = {i: fill.count(i) for i in fill}
            times = min(left[i] // k for i, k in need.items())
            for i, k in need.items():
                left[i] -= k * times
            # Substitute actual lengths: go as far as every slot's current run reaches.
            while times:
                slots, taken = [], defaultdict(int)
                for i in fill:
                    at = 0
                    while runs[i][at][1] <= taken[i, at]:
                        at += 1
                    taken[i, at] += 1
                    slots.append((i, at))
                step = max(min(times, *(runs[i][at][1] // k for (i, at), k in taken.items())), 1)
                offset = 0
                for i, at in slots:
                    place(runs[i][at][0], step, 1, sequences, offset)
                    offset += runs[i][at][0]
                for (i, at), k in taken.items():
                    runs[i][at][1] -= k * step
                for i in need:
                    runs[i] = [r for r in runs[i] if r[1]]
                leave(capacity - offset, sequences, step)
                sequences, times = sequences + step, times - step

    for length in sorted((n for n in counts if n <= capacity // SMALL_SHARE), reverse=True):
        number = counts[length]
        while number:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                fresh = -(-number // (capacity // length))
                leave(capacity, sequences, fresh)
                sequences += fresh
                continue
            room = open_rooms[at]
            first, many = rooms[room].pop()
            if not rooms[room]:
                open_rooms.pop(at)
            each = min(room // length, number)
            filled = min(many, number // each)
            place(length, each * filled, each, first, capacity - room)
            leave(room, first + filled, many - filled)
            leave(room - each * length, first, filled)
            number -= each * filled
    return places


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    ``length`` must be between 1 and ``capacity``. Ranks within a length are
    counted in many parts, so a length that most pieces share is spread over
    tasks. Equal rows get places of their own; an empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = pieces.columns
    split = pieces.withColumn("part", F.pmod(F.xxhash64(*names), F.lit(parts)).cast("int"))
    sizes = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = stored(sizes.select(F.col("length").alias("_l"), F.col("part").alias("_p"), "n", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before")), "ranks")
    counts = {r["_l"]: r["n"] for r in before.groupBy("_l").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(plan_sequences(counts, capacity))
    table = np.array(plan, np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def find_place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, first_ranks, each, first, offset = shared.value.T
        # Both columns ascend together, so one number orders them.
        at = np.searchsorted((lengths << 48) + first_ranks, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        k = rank.to_numpy() - first_ranks[at]
        return pd.DataFrame({"sequence_id": first[at] + k // each[at],
                             "offset": offset[at] + k % each[at] * lengths[at]})

    ranked = split.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(*names)) - 1)
    joined = ranked.join(before, (F.col("length") == F.col("_l")) & (F.col("part") == F.col("_p")))
    placed = joined.withColumn("place", find_place(F.col("length"), F.col("rank") + F.col("before")))
    return placed.select(*names, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = CAPACITY,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack all ``docs``; one row per piece."""
    return pack_pieces(token_pieces(docs, tokenizer_json, end_id, capacity, key, text), capacity)
