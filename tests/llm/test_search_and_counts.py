"""Token counts, ranked search and infilling texts against plain versions."""

import hashlib
import math
import random
import re
import sys
import unicodedata
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from courtcast.llm import fill_middle, lexical_search, queries, token_counts, tokens
from courtcast.llm.reference_sql import BENCHMARK_MATCHES_SQL
from tests.compare import assert_same_rows

# Texts made up for the tests: null, empty, blank, markers, repeats, long, white space and marks beyond ASCII.
TEXTS = [None, "", " \n\t", "one", "a b\nc d\n", "İ. Kaya, İ.Ö. 300; x İ,y", "end<|endoftext|>  start<|ENDOFTEXT|>", "in <P> the\ntext",
         "It's 12,345.67. Größe,\x85naïve! 東京　x ́b", "x" * 70_000, "same old text\nsame old text\n" * 900,
         "same old text\nsame old text\n" * 900, "".join(f"w{i % 997} \n"[: 3 + i % 4] for i in range(60_000)), "\n\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, 1, "clash") for i, t in enumerate(TEXTS)] + [(None, "one two", 2, ""), (None, "one", 3, None), (3, "one", 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, form string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_whole_texts(docs, name):
    plain = Tokenizer.from_str(queries.tokenizer(name))
    want = sorted((str(r["doc_id"]), len((r["text"] or "").encode()),
                   len(plain.encode(r["text"] or "", add_special_tokens=False))) for r in docs.collect())
    for common in (0, 3, token_counts.COMMON):  # all, most and none of the pre-tokens pass through the join
        got = token_counts.count_tokens(docs, queries.tokenizer(name), common=common).collect()
        assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert token_counts.count_tokens(docs.limit(0), queries.tokenizer(name)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_and_digit_before_punctuation(name):
    encoder = tokens.PieceEncoder(queries.tokenizer(name))
    chars = [c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] in "LN" and not "丐" < c < "鼀"
             and not "감" < c < "휀" and ord(c) < 0x20000]
    texts = [f"{before}{c}{mark} x" for c in chars for before, mark in (("", "."), ("a ", ","))]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, w in zip(texts, whole, strict=True) if np.frombuffer(encoder.encode(t), "<u4").tolist() != w.ids]
    assert not wrong


def ranked(docs, items, k=10):
    """Scores of every document for every item, one by one."""
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [(key, Counter(terms(text))) for key, text in docs]
    total, number = sum(c.total() for _, c in counts), sum(c.total() > 0 for _, c in counts)
    weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in c for _, c in counts) + 1)))
              for _, text in items for t in terms(text)}
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 25 + 75 * c.total() * number // total if total else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        yield from ((item, rank, key, -s) for rank, (s, _, _, key) in enumerate(sorted(scores)[:k], 1))


def test_ranked_search_matches_scores_of_all_pairs(spark, docs, monkeypatch):
    rng = random.Random(3)
    words = ["Ähre", "corn", "CORN", "wheat", "rye", "oats", "x1", "barley"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(100, 400)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = [(1, "corn and wheat, corn!"), (2, None), (3, "one same text w5 w6"), (4, "ähre Ähre"), (5, "unheard of"), (None, "rye")]
    queries_ = spark.createDataFrame([*items, (1, "corn and wheat, corn!")], "item_id long, text string")
    want = sorted(ranked([tuple(r) for r in texts.collect()], items), key=str)
    assert sorted(map(tuple, lexical_search.rank_documents(texts, queries_).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 200)
    monkeypatch.setattr(lexical_search, "CELLS", 60)
    assert sorted(map(tuple, lexical_search.rank_documents(texts, queries_).collect()), key=str) == want
    assert lexical_search.rank_documents(texts.limit(0), queries_).count() == 0
    assert lexical_search.rank_documents(texts, queries_.limit(0)).count() == 0


def test_benchmark_matches_equal_reference_sql(spark, sf01):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf01}/{table}.parquet')")
    assert_same_rows(queries.benchmark_matches(spark, sf01), con.execute(BENCHMARK_MATCHES_SQL).fetchdf())


def infilled(text, key):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), out


def test_infilled_texts_match_plain_cuts_and_are_restored(docs):
    moved = fill_middle.fill_in_middle(docs)
    rows = moved.select("*", fill_middle.restored(moved["output"], moved["form"]).alias("back")).collect()
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(str, (tuple(r)[:6] for r in rows))) == sorted(str((k, *infilled(t, k))) for k, t in texts)
    assert sorted(r["back"] for r in rows) == sorted(t or "" for _, t in texts)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_give_shared_chunks():
    rng = random.Random(9)
    passage = bytes(rng.choices(b"abcdef \n", k=60_000))
    cut = [{d[a:b] for a, b in zip([0, *e], e)} for d in (passage, b"other start" + passage) for e in [fill_middle.chunk_ends(d)]]
    assert len(cut[0]) > 30 and len(cut[0] - cut[1]) <= 1
