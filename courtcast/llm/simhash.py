"""Near-duplicate groups by SimHash fingerprints and vantage points.

Texts whose 64-bit fingerprints differ in few bits are linked; groups are the
connected components. Distances from random texts to any vantage point pile up
around 32 bits, where triangle bounds prune little, so fingerprints are first
split into shards: cut into more segments than bits may differ, two linked
fingerprints agree in some segments, and every choice of agreeing segments is a
shard key. Within a shard fingerprints are arranged by their Hamming distance
to vantage points. A shard too large for one task is cut into distance rings;
rings further apart than the link distance are never compared, and those that
overlap a ring's boundary are compared with it block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.components import connected_components
from courtcast.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 2048
ROWS_PER_SLICE = 256
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the hashes
    of its ``size``-word shingles, repeats included. No words: 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - size + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED)
                       for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      size: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fp)``: the fingerprint of each text as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(i, ROWS_PER_SLICE)
                values = np.array([fingerprint(t, size) for t in part.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], [key, "fp"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind}, fp long")


def vantage_links(points: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links (index pairs) that connect exactly the points that chains of
    distances up to ``max_bits`` connect.

    Takes a point as vantage point and links the ball around it. By the
    triangle inequality only points within twice the distance can be near a
    point of the ball; each such point needs one link to it. The ball is then
    done with, so a dense group costs a few balls, not all its pairs.
    """
    found, rest = [], np.arange(len(points))
    while len(rest) > 1:
        distance = np.bitwise_count(points[rest] ^ points[rest[0]])
        inside = distance <= max_bits
        ball, shell, vantage = rest[inside], rest[~inside & (distance <= 2 * max_bits)], rest[0]
        if len(ball) > 1:
            found.append((ball[1:], np.full(len(ball) - 1, vantage)))
            for i in range(0, len(shell), 256):
                part = shell[i:i + 256]
                near = np.bitwise_count(points[part][:, None] ^ points[ball][None, :]) <= max_bits
                hit = near.any(axis=1)
                found.append((part[hit], ball[near[hit].argmax(axis=1)]))
        rest = rest[~inside]
    return found


def _links_by_shard(max_bits: int):
    """Arrow function over rows sorted by shard: (shard, fp, id) to (a, b)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pd.DataFrame) -> pa.RecordBatch:
            shard, fp, ids = (rows[c].to_numpy() for c in ("shard", "fp", "id"))
            points = fp.view(np.uint64)
            cuts = np.concatenate(([0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)]))
            found = [(lo + a, lo + b) for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)
                     if hi - lo > 1 for a, b in vantage_links(points[lo:hi], max_bits)]
            a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        open_shard = None  # rows of the last shard seen, which the next batch may continue
        for batch in batches:
            rows = batch.to_pandas()
            if open_shard is not None:
                rows = pd.concat([open_shard, rows], ignore_index=True)
            if len(rows):
                last = rows["shard"].to_numpy() == rows["shard"].iloc[-1]
                open_shard = rows[last]
                yield links(rows[~last].reset_index(drop=True))
        if open_shard is not None:
            yield links(open_shard.reset_index(drop=True))

    return run


def _segment_keys(fp: Column, max_bits: int, segments: int) -> Column:
    """One key per choice of ``segments - max_bits`` segments of the bits."""
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [sum(((1 << edges[s + 1]) - (1 << edges[s])) for s in chosen)
             for chosen in combinations(range(segments), segments - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def near_links(points: DataFrame, max_bits: int = MAX_BITS, segments: int | None = None,
               block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` between ids of ``points(id, fp)``, distinct in ``fp``,
    that connect all fingerprints up to ``max_bits`` apart.

    ``segments`` sets how finely shards are cut; by default one more than
    ``max_bits``, and more for larger tables. Every choice finds all links.
    """
    if segments is None:
        rows = points.count()
        segments = max_bits + (1 if rows < 1 << 23 else 2 if rows < 1 << 31 else 3)
    keyed = points.select("id", "fp", F.explode(_segment_keys(F.col("fp"), max_bits, segments)).alias("key"))
    # A shard's vantage point is its smallest fingerprint; large shards are cut into distance rings.
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("vantage")).where("n > 1")
    sizes = stored(sizes, "shards")
    small = (keyed.join(sizes.where(F.col("n") <= block).select("key"), "key")
             .select(F.col("key").alias("shard"), "fp", "id"))
    large = sizes.where(F.col("n") > block)
    pieces = small
    if not large.isEmpty():
        placed = stored(keyed.join(large, "key").withColumn(
            "ring", F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage"))).cast("int")), "rings")
        rings = placed.groupBy("key", "ring").agg(F.ceil(F.count("*") * 2 / block).cast("int").alias("cuts"))
        per_key = rings.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("ring", "cuts"))).alias("cuts"))
        cut = F.pmod(F.xxhash64("id"), F.element_at("cuts", F.col("ring"))).cast("int")

        def meetings(me: Column) -> Column:
            """All pairs of this row's block and a block in an overlapping ring, smaller first."""
            def with_ring(other: Column) -> Column:
                blocks = F.sequence(F.lit(0), F.coalesce(F.element_at(F.col("cuts"), other), F.lit(0)))
                theirs = F.transform(F.filter(blocks, lambda k: k < F.coalesce(
                    F.element_at(F.col("cuts"), other), F.lit(0))), lambda k: other * (1 << 20) + k)
                return F.transform(theirs, lambda t: F.struct(F.least(me, t).alias("x"), F.greatest(me, t).alias("y")))

            rings_near = F.sequence(F.greatest(F.col("ring") - max_bits, F.lit(0)),
                                    F.least(F.col("ring") + max_bits, F.lit(64)))
            return F.flatten(F.transform(rings_near, with_ring))

        blocks = (placed.join(per_key, "key").withColumn("me", F.col("ring") * (1 << 20) + cut)
                  .select("key", "fp", "id", F.explode(meetings(F.col("me"))).alias("p")))
        pieces = small.union(blocks.select(F.xxhash64("key", "p.x", "p.y").alias("shard"), "fp", "id"))
    dealt = pieces.repartition("shard").sortWithinPartitions("shard")
    kind = dict(points.dtypes)["id"]
    return dealt.mapInArrow(_links_by_shard(max_bits), f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, fingerprint, component_id)`` per row of ``docs``.

    Texts with equal fingerprints are one point of the graph, whatever their
    number. ``component_id`` is the smallest key in the group, itself included;
    it is null only if all keys of the group are.
    Null and empty texts have fingerprint 0 and form a group with each other;
    rows with equal or null keys are kept and linked like any other; other
    columns of ``docs`` are ignored.
    """
    prints = stored(with_fingerprints(docs, key, text, size), "fingerprints")
    points = stored(prints.groupBy("fp").agg(F.min(key).alias("smallest")), "points")
    components = connected_components(near_links(points.select(F.col("fp").alias("id"), "fp"), max_bits))
    members = stored(points.join(components, points["fp"] == components["id"])
                     .select("fp", "smallest", "component"), "members")
    groups = stored(members.groupBy("component").agg(F.min("smallest").alias("component_id")), "smallest")
    linked = members.join(groups, "component").select(F.col("fp").alias("_fp"), "component_id")
    alone = points.join(members, "fp", "left_anti").select("fp", "smallest")
    of_print = linked.union(alone)
    return (prints.join(stored(of_print, "groups"), F.col("fp") == F.col("_fp"))
            .select(key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
