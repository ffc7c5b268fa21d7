"""Native text operators against plain Python on small rows with odd cases."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtcast.llm import quality, sketches

WORD = re.compile("[^\x20\x09-\x0D]+")
# Texts made up for the tests: null, empty, blank, short, repeated, very long, non-ASCII.
TEXTS = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x x x x x x x x x", "Größe | der # Straße\nja\n\nja\n ",
         " ".join(f"w{i % 997}" for i in range(20_000)), "same text here for both rows ok", "same text here for both rows ok",
         "the quick brown fox jumps over the lazy dog again and again until night falls on the quiet town\nend"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")


def statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_text_statistics_match_plain_counts(docs):
    got = {r["doc_id"]: tuple(r)[1:] for r in quality.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {3 * i: statistics(t) for i, t in enumerate(TEXTS)}


def test_log_ratio_separates_junk_from_trusted_prose(spark):
    rng, vocabulary = random.Random(8), [f"word{i}" for i in range(12)]
    good = [(i, " ".join(rng.choices(vocabulary, k=200))) for i in range(40)]
    junk = [(100 + i, "!!! ".join(rng.choices(vocabulary, k=200))) for i in range(10)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    kept = {r["doc_id"]: r["log_ratio"] for r in quality.judge_quality(docs, trusted).collect()}
    assert min(kept[i] for i, _ in good) > quality.THRESHOLD > max(kept[i] for i, _ in junk)


def test_quality_without_trusted_documents_or_rows(docs):
    none = docs.select("doc_id").limit(0)
    judged = quality.judge_quality(docs, none)
    assert judged.where("log_ratio != 0").count() == 0 and judged.count() == len(TEXTS)
    assert quality.judge_quality(docs.limit(0), none).count() == 0


def test_fingerprints_and_edits(docs):
    rows = sketches.compare_with_edits(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - quarter] + following[:quarter]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["n_chars"] == len(text)
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    assert rows[9]["fingerprint"] == rows[10]["fingerprint"] and rows[9]["near_next"] == 1
    assert rows[0]["fingerprint"] == "" and rows[0]["near_next"] == 1 and rows[3]["fingerprint"] != ""


def test_containment_estimates_follow_true_containment(spark):
    part = " ".join(f"p{i}" for i in range(4000))
    whole = part + " " + " ".join(f"q{i}" for i in range(36_000))
    row = (spark.createDataFrame([(part, whole)], "a string, b string")
           .select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
           .select(sketches.containment(F.col("a"), F.col("b")), sketches.containment(F.col("b"), F.col("a")))).head()
    assert row[0] == 1 and row[1] == pytest.approx(0.1, abs=0.02)


def test_next_row_crosses_ranges_and_wraps(spark):
    keys = [-5, 0, 1, 2, 50, 51, 1 << 40]
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    got = {r["k"]: r["next_v"] for r in sketches.with_next_row(rows, "k", ["v"]).collect()}
    assert got == {k: str(keys[(i + 1) % len(keys)]) for i, k in enumerate(keys)}
