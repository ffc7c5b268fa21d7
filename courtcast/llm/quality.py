"""Quality rules: text statistics and a hashed n-gram likelihood ratio.

Two rules judge every document. The first counts words and repeated passages.
The second compares two multinomials over hashed word unigrams and bigrams, one
of trusted documents and one of the whole corpus: a text's mean log ratio per
n-gram says whether it reads like the trusted texts, and texts below a fixed
threshold go. Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.text import let, literal_doubles, shingle_hashes, words

BUCKETS = 1 << 14
MAX_TRUSTED = 50_000
THRESHOLD = -0.15
SMOOTHING = 1.0
WINDOW = 5
# Letter or digit runs and punctuation runs, the tokens of the n-gram model.
TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def _positions_in_repeats(word_list: Column) -> Column:
    """How many words lie in a window of five that occurs twice or more."""
    def covered(h: Column) -> Column:
        by_hash = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def total(p: Column) -> Column:
            gaps = F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(let(by_hash, repeated), total))

    return F.when(F.size(word_list) <= WINDOW, F.lit(0)).otherwise(let(shingle_hashes(word_list, WINDOW), covered))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed to ``docs``. A null text counts as empty; equally named
    columns of ``docs`` are replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    w = words(F.col(text))
    stats = let(w, lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        _positions_in_repeats(ws).cast("long").alias("n_repeat_words")))
    out = docs.withColumn("_stats", stats)
    n, repeats = F.col("_stats.n_words"), F.col("_stats.n_repeat_words")
    return out.withColumns({
        "n_words": n,
        "word_chars": F.col("_stats.word_chars"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeats,
        "base_failed": (n < 10) | (100 * repeats > 20 * n),
    }).drop("_stats")


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of a text's word unigrams and bigrams."""
    def both(h: Column) -> Column:
        pairs = F.transform(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))),
                            lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
        return F.transform(F.concat(h, pairs), lambda x: x.bitwiseAND(F.lit(buckets - 1)).cast("int"))

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return let(F.transform(tokens, lambda t: F.xxhash64(t)), both)


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED,
                   key: str = "doc_id", text: str = "text") -> list[float]:
    """Per bucket, log of its share in trusted texts over its share in all texts.

    All of ``docs`` are counted. At most about ``max_trusted`` trusted
    documents, chosen by a hash of their id, form the target, so their ids can
    be broadcast. Without trusted documents every ratio is 0.
    """
    ids = trusted_ids.select(F.col(key).alias("_trusted")).where("_trusted is not null")
    share = max_trusted / max(ids.count(), 1)
    if share < 1:
        ids = ids.where(F.pmod(F.xxhash64("_trusted"), F.lit(1 << 20)) < int(share * (1 << 20)))
    ids = F.broadcast(ids.distinct())
    grams = (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
             .join(ids, F.col("_id") == F.col("_trusted"), "left")
             .select(F.col("_trusted").isNotNull().cast("long").alias("t"),
                     F.explode(ngram_buckets(F.col("_text"), buckets)).alias("b")))
    rows = grams.groupBy("b").agg(F.count("*").alias("n"), F.sum("t").alias("t")).collect()
    total, target = sum(r["n"] for r in rows), sum(r["t"] for r in rows)
    ratios = [0.0] * buckets
    if target:
        for r in rows:
            ratios[r["b"]] = (math.log((r["t"] + SMOOTHING) / (target + SMOOTHING * buckets))
                              - math.log((r["n"] + SMOOTHING) / (total + SMOOTHING * buckets)))
    return ratios


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS,
                  max_trusted: int = MAX_TRUSTED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with their text statistics, ``log_ratio`` and ``kept``.

    ``kept`` is false for documents that fail the counting rule or whose mean
    log ratio per n-gram is below ``threshold``. Null and empty texts have no
    words and are not kept; an empty table gives an empty result. Repeated rows
    are judged alike. Columns named like an added one are replaced.
    """
    ratios = fit_log_ratios(docs, trusted_ids, buckets, max_trusted, key, text)
    mean = let(ngram_buckets(F.col(text), buckets), lambda b: F.aggregate(
        b, F.lit(0.0), lambda a, x: a + F.get(literal_doubles(ratios), x)) / F.greatest(F.size(b), F.lit(1)))
    judged = text_statistics(docs, text).withColumn("log_ratio", mean)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
