"""Every stage on odd rows: nulls, empty texts, repeats, clashing column names, no rows."""

import random

import pytest

import corpus_pipeline

CLASHES = ["n_words", "kept", "size", "secrets", "copies", "masked_text", "fingerprint", "length", "target"]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    rng = random.Random(1)
    words = [w for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(20).collect() for w in r["text"].split()]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    # The credential is made up for the test.
    rows = [(i, t + " password=hunter22x", "src") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1] + " tail", None), (None, texts[2][::-1], "src"), (90, None, None), (91, "", "src"), (92, " \n", "src")]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    return spark.createDataFrame([(*r, len(r[1] or ""), *[f"{c} of {r[0]}" for c in CLASHES]) for r in rows], schema)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, sf001, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, sf001)
    rows = out.collect()
    assert stage(spark, docs.limit(0), sf001).count() == 0
    if name == "best-fit packing":
        assert len(rows) >= docs.count()
        return
    assert out.columns == docs.columns
    assert all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in CLASHES)
    ids = [r["doc_id"] for r in rows]
    if name == "quality rules":
        assert ids.count(0) in (0, 2) and not {90, 91, 92} & set(ids)
    elif name == "simhash near-dedup":
        assert ids.count(0) == 1 and len({90, 91, 92} & set(ids)) == 1 and ids.count(None) >= 1
    elif name == "secret scans":
        assert len(rows) == docs.count() and not any("hunter22x" in (r["text"] or "") for r in rows)
        assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
