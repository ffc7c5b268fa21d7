"""Threshold-scaled text fingerprints.

A text's fingerprint keeps every distinct hash of its five-word shingles that
lies below a fixed fraction of the hash range. Kept hashes are a uniform sample
of the text's shingles that is the same sample wherever a shingle occurs, so
the share of one fingerprint found in another estimates how much of the first
text the second contains, however unequal their lengths. The union of two
fingerprints is the fingerprint of both texts together, as long as each has a
hash below the threshold. Very short texts may have none; they keep their
smallest hash, which tells equal texts but not that a longer text contains them.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.text import let, literal_longs, shingle_hashes, words

SHINGLE_WORDS = 5
# Hashes are kept if their leading LEADING_ZERO_BITS bits are zero: one in four.
LEADING_ZERO_BITS = 2


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, zero_bits: int = LEADING_ZERO_BITS) -> Column:
    """Sorted distinct kept hashes of a text.

    The text's smallest hash (unsigned) is always kept, so only texts without
    words, and null, have an empty sketch.
    """
    def keep(h: Column) -> Column:
        # Flipping the top bit orders signed longs as unsigned ones.
        smallest = F.array_min(F.transform(h, lambda x: x.bitwiseXOR(F.lit(-(1 << 63)))))
        kept = F.filter(h, lambda x: F.shiftrightunsigned(x, 64 - zero_bits) == 0)
        least = F.when(F.size(h) > 0, F.array(smallest.bitwiseXOR(F.lit(-(1 << 63))))).otherwise(
            F.array().cast("array<bigint>"))
        return F.when(F.size(kept) > 0, kept).otherwise(least)

    return F.array_sort(F.array_distinct(let(shingle_hashes(words(text), shingle_words), keep)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, 0 to 1. Two
    empty sketches are alike (1); an empty and a filled one are not (0)."""
    return (F.when(F.size(a) == 0, (F.size(b) == 0).cast("double"))
            .otherwise(F.size(F.array_intersect(a, b)) / F.size(a)))


def sketch_text(sketch_column: Column) -> Column:
    """A sketch as text: its hashes in 16 hexadecimal digits each, joined."""
    return F.lower(F.array_join(F.transform(sketch_column, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _range_bucket(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` (ascending) at or below ``key``, by binary search."""
    top = 1 << max(len(bounds).bit_length() - 1, 0)
    steps = literal_longs([top >> i for i in range(top.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda i, s: i + F.when(
        F.get(literal_longs(bounds), (i + s - 1).cast("int")) <= key, s.cast("int")).otherwise(0))


def with_next_row(rows: DataFrame, key: str, columns: list[str], max_buckets: int = 1 << 16) -> DataFrame:
    """Add ``next_<column>``: each row's successor's value in ascending ``key``
    order; the last row is followed by the first.

    Rows are dealt to many ranges of the integer ``key`` and ordered within
    each. The first row of a range is also dealt to the range before it, so
    every range is complete by itself and no task sees more than its range.
    Null keys come first; rows with equal keys are ordered by ``columns``.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(16 * partitions, max_buckets)
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(rows.agg(F.percentile_approx(key, shares, 20 * buckets)).head()[0] or []))
    if not bounds:
        bounds = [0]
    bucket = F.coalesce(_range_bucket(F.col(key), bounds), F.lit(0))
    nulls_first = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    firsts = {r["b"]: r["k"] for r in rows.groupBy(bucket.alias("b")).agg(F.min(nulls_first).alias("k")).collect()}
    filled = sorted(firsts)
    before = {b: filled[i - 1] for i, b in enumerate(filled)}
    span = range(len(bounds) + 1)
    first_key = literal_longs([firsts.get(b, 0) for b in span])
    bucket_before = literal_longs([before.get(b, 0) for b in span])
    homes = let(bucket, lambda b: F.when(
        F.get(first_key, b) == nulls_first,
        F.array(F.struct(b.cast("long").alias("b"), F.lit(False).alias("guest")),
                F.struct(F.get(bucket_before, b).alias("b"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(b.cast("long").alias("b"), F.lit(False).alias("guest")))))
    order = Window.partitionBy("_home.b").orderBy("_home.guest", F.col(key).asc_nulls_first(), *columns)
    dealt = rows.withColumn("_home", F.explode(homes))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not _home.guest").drop("_home"))


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last quarter of code points replaced by as many from
    the start of ``following``, or all of it if that is shorter."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each.

    The edited copy takes its last quarter from the next document by ``key``.
    Returns the key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (containment of the text's fingerprint in its
    edited copy's and in the next document's). Null texts count as empty;
    other columns of ``docs`` are ignored; a single row follows itself.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("sketch", sketch(F.col("text")))
    both = with_next_row(rows, key, ["text", "sketch"])
    edited = both.select(key, F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
                         edited_text(F.col("text"), F.col("next_text")).alias("edited"))
    done = edited.withColumn("edited_sketch", sketch(F.col("edited")))
    return done.select(
        key, "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        sketch_text(F.col("sketch")).alias("fingerprint"),
        sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
