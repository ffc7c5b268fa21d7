"""The source mix against documents taken one by one in order of rank."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtcast.llm import mixing


def one_by_one(rows):
    """Copies of each document: whole ones, then a sample in order of rank."""
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["source"]] += r["size"]
    copies = {}
    for source, target in mixing.source_targets(dict(sizes)).items():
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: r["rank"])
        whole = int(target / sizes[source] + 1e-9) if sizes[source] else 0
        left, skipped = target - whole * sizes[source], []
        for r in own:
            fits = left > 1e-6 and r["size"] <= left
            left -= r["size"] * fits
            copies[r["at"]] = whole + fits
            skipped += [] if fits or left <= 1e-6 else [(r["size"], r["rank"], r["at"])]
        if skipped and min(skipped)[0] < 2 * left:
            copies[min(skipped)[2]] += 1
    return copies


@pytest.mark.parametrize("keyed", [True, False])
def test_mix_takes_documents_in_order_of_rank(spark, keyed):
    rng = random.Random(12)
    rows = [(i if keyed else None, " ".join(f"t{i}" for _ in range(int(rng.lognormvariate(3, 1)) + 1)), rng.choice(["a", "b", "b", "b", "c", None]), i, "clash")
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at int, copies string")
    size = F.size(F.split("text", " ")).cast("long")
    ranked = docs.select("source", "at", size.alias("size"), mixing._rank(mixing._random(F.col("doc_id"), F.col("text"), 42), size).alias("rank"))
    mixed = mixing.mix_sources(docs).collect()
    assert {r["at"]: r["copies"] for r in mixed} == one_by_one(ranked.collect())
    taken = defaultdict(int)
    for r in mixed:
        taken[r["source"], r["target"]] += r["size"] * r["copies"]
    assert all(abs(n / target - 1) < 0.02 for (_, target), n in taken.items())


def test_odd_rows_of_a_mix(spark):
    schema = "doc_id long, text string, source string, size string"
    docs = spark.createDataFrame([(1, None, "a", "x"), (2, "", None, "y"), (None, "one two", "b", "z"), (None, "one two", "b", "z")], schema)
    rows = mixing.mix_sources(docs).collect()
    assert sorted((r["size"], r["copies"]) for r in rows if r["size"]) == [(2, 1), (2, 1)] and len(rows) == 4
    assert mixing.mix_sources(docs.limit(0)).count() == 0
