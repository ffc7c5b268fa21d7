"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document is first taken in as
many whole copies as its source's target holds whole sources. What is left of
the target is a sample without repeats: documents are ranked by the odds of a
fixed random number over the odds of their inclusion, which fall with their
size, and taken in that order; those that would overshoot the target are
skipped. The outcome is a rank per source and a few single documents behind
it, so choosing is a filter on each row and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.storage import stored
from courtcast.llm.text import words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3.0
RANK_BUCKETS = 1 << 14
# Odds of a usual document (the root of some 400 words), so that ranks spread over all buckets.
RATIO_SCALE = 20.0
# Documents behind the cut that may fill what is left of a target.
FILLERS = 1000


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                   max_copies: float = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of ``sizes`` over the sources by weight.

    Weights repeat over the sources in code point order, null last. No target
    exceeds ``max_copies`` times the source's size; what a source cannot take
    is shared by weight among the others. Sources of size 0 get 0.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    limit = {s: max_copies * sizes[s] for s in names}
    targets: dict[str | None, float] = {}
    open_, left = set(names), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in names if s in open_ and weight[s] * unit >= limit[s]]
        if not over:
            return targets | {s: weight[s] * unit for s in open_}
        for s in over:
            targets[s] = limit[s]
            left -= limit[s]
            open_.remove(s)
    return targets


def _random(key: Column, text: Column, seed: int) -> Column:
    """A fixed random number between 0 and 1 for each document; the text keeps
    documents with missing or repeated keys apart."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 11).cast("double") + 0.5) / float(1 << 53)


def _rank(u: Column, size: Column) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 in the same order.

    Within a source the odds of inclusion fall with the root of the size: a
    sample made of many documents comes nearer to its target, and is less of a
    matter of luck, than one that a few long documents decide.
    """
    ratio = u / (1 - u) * F.sqrt(F.greatest(size, F.lit(1)))
    return ratio / (RATIO_SCALE + ratio)


def _fill(pdf: pd.DataFrame) -> pd.DataFrame:
    """Take documents in order of rank as long as they fit, and skip those that
    do not: the rank of the first one skipped, and those taken behind it."""
    units = pdf.groupby("rank", sort=True)["size"].sum()
    left = float(pdf["wanted"].iloc[0] - pdf["before"].iloc[0])
    cut, behind, over = None, [], []
    for rank, size in units.items():
        if size <= left:
            left -= size
            if cut is not None and size:
                behind.append(rank)
        else:
            cut = rank if cut is None else cut
            over.append((size, rank))
    # One more document may end nearer to the target than none.
    if over and min(over)[0] < 2 * left:
        behind.append(min(over)[1])
    return pd.DataFrame({"_s": [pdf["s"].iloc[0]], "cut": [cut], "bucket": [int(pdf["bucket"].max())], "behind": [behind]})


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES, seed: int = 42,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix
    takes the document, 0 to ``max_copies``).

    Null texts have size 0, null sources form one source. Rows with equal or
    null keys are drawn apart if their texts differ; repeats of a whole row are
    taken alike. Columns named like an added one are replaced; an empty table
    stays empty. One row per source passes through the driver.
    """
    size = F.size(words(F.col(text))).cast("long")
    measured = stored(docs.select(F.col(source).alias("s"), size.alias("size"),
                                  _random(F.col(key), F.col(text), seed).alias("u")), "sizes")
    sizes = {r["s"]: r["n"] for r in measured.groupBy("s").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes, weights, max_copies)
    plan = []
    for s, n in sizes.items():
        ratio = targets[s] / n if n else 0.0
        whole = min(int(ratio + 1e-9), int(max_copies))
        fraction = max(ratio - whole, 0.0)
        plan.append((s, n, targets[s], whole, fraction if fraction > 1e-9 else 0.0))
    kind = docs.schema[source].dataType.simpleString()
    sources = docs.sparkSession.createDataFrame(plan, f"_s {kind}, source_size long, target double, whole int, fraction double")

    # Sums per source and bucket of ranks lead to the bucket where the rest of the target is
    # reached. Only that bucket and some documents behind it are looked at one by one.
    ranked = (measured.join(F.broadcast(sources), F.col("s").eqNullSafe(F.col("_s"))).where("fraction > 0")
              .select("s", "size", _rank(F.col("u"), F.col("size")).alias("rank"), (F.col("fraction") * F.col("source_size")).alias("wanted"))
              .withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS)))
    up_to = Window.partitionBy("s").orderBy("bucket")
    buckets = (ranked.groupBy("s", "bucket").agg(F.sum("size").alias("n"), F.count("*").alias("docs"), F.first("wanted").alias("wanted"))
               .withColumn("before", F.sum("n").over(up_to) - F.col("n")).withColumn("seen", F.sum("docs").over(up_to) - F.col("docs")))
    reached = F.col("before") + F.col("n") > F.col("wanted")
    first = F.min(F.when(reached, F.col("seen") + F.col("docs"))).over(Window.partitionBy("s"))
    near = (buckets.withColumn("first", first).where(reached & (F.col("seen") <= F.col("first") + FILLERS))
            .select(F.col("s").alias("_cs"), F.col("bucket").alias("_cb"), F.min("before").over(Window.partitionBy("s")).alias("before")))
    inside = ranked.join(F.broadcast(near), F.col("s").eqNullSafe(F.col("_cs")) & (F.col("bucket") == F.col("_cb")))
    cuts = inside.groupBy("s").applyInPandas(_fill, f"_s {kind}, cut double, bucket long, behind array<double>")
    cuts = cuts.select(F.col("_s").alias("_c"), "cut", "behind")
    table = stored(sources.join(cuts, F.col("_s").eqNullSafe(F.col("_c")), "left").drop("_c"), "source_cuts")

    base = docs.drop("size", "source_size", "target", "copies")
    joined = base.join(F.broadcast(table), base[source].eqNullSafe(table["_s"]))
    own_size = F.size(words(base[text])).cast("long")
    rank = _rank(_random(base[key], base[text], seed), own_size)
    # Without a cut all documents of the source fit.
    taken = table["cut"].isNull() | (rank < table["cut"]) | F.array_contains(table["behind"], rank)
    extra = F.when(table["fraction"] > 0, taken.cast("int")).otherwise(0)
    return joined.select(*[base[c] for c in base.columns], own_size.alias("size"), table["source_size"], table["target"],
                         (table["whole"] + extra).alias("copies"))
