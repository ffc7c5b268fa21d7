"""Near-duplicate groups, mixing and address templates against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from courtcast.llm import mixing, simhash, url_templates
from courtcast.llm.components import connected_components


def brute_components(points, max_bits):
    root = list(range(len(points)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= max_bits:
                a_, b_ = sorted((find(i), find(j)))
                root[b_] = a_
    return [find(i) for i in range(len(points))]


def clustered_points(n=400):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    points = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(n)}
    return sorted(points | {0, (1 << 64) - 1})


@pytest.mark.parametrize("segments, block", [(5, 2048), (6, 2048), (5, 8)])
def test_links_connect_what_brute_force_connects(spark, segments, block):
    points = clustered_points()
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(enumerate(signed)), "id long, fp long")
    found = connected_components(simhash.near_links(table, 4, segments, block))
    got = {r["id"]: r["component"] for r in found.distinct().collect()}
    assert [got.get(i, i) for i in range(len(points))] == brute_components(points, 4)


def test_fingerprint_follows_its_definition():
    for text in ("a", "A b C", "one two three four five Six", "é É x\u00a0y z w\tv  u", "w " * 500 + "end"):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_groups_with_copies_nulls_and_clashing_columns(spark):
    rows = [(5, "same words in this text", 1), (2, "same words in this text", 1), (9, None, 1), (7, "", 1), (4, "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {5: 2, 2: 2, 9: 7, 7: 7, 4: 4}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_without_key_link_their_near_copies(spark, monkeypatch):
    # Fingerprints made up for the test: 0 and 255 are linked only through 15, which has no key.
    prints = spark.createDataFrame([(3, 0), (None, 15), (2, 255), (None, -1), (8, 1 << 40 | 0xFFFFF << 12)], "doc_id long, fp long")
    monkeypatch.setattr(simhash, "with_fingerprints", lambda *_: prints)
    got = {(r["doc_id"], r["fingerprint"][-2:]): r["component_id"] for r in simhash.near_duplicate_groups(prints).collect()}
    assert got == {(3, "00"): 2, (None, "0f"): 2, (2, "ff"): 2, (None, "ff"): None, (8, "00"): 8}


def test_different_texts_with_null_or_equal_ids_all_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (1, texts[4]), (2, texts[4]), (2, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == list(zip([None, None, 7, 7, 1, 2], texts, strict=True))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)]
    got = {(r["id"], r["component"]) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 10) for i in range(10, 41)} | {(i, 100) for i in range(100, 160)}


def test_targets_share_all_words_and_respect_the_limit():
    sizes = {"b": 1000, "a": 10, None: 500, "c": 0}
    targets = mixing.source_targets(sizes)
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets["a"] == 30 and targets["c"] == 0 and all(targets[s] <= 3 * n + 1e-9 for s, n in sizes.items())
    assert mixing.source_targets({}) == {}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "b", "b", "b", "c", None]), 1) for i in range(3000)] + [(1, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, whole int")
    first = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    order = ["doc_id", "size", "copies"]
    assert first[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    first["taken"] = first["size"] * first["copies"]
    by = first.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(first) == len(rows) and first["copies"].max() <= 3 and ((by["taken"] - by["target"]).abs() <= 30).all()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_addresses_rules_and_templates(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"), ("shop.test/ad/", "block"))
    urls = ["HTTP://A.Example.NET/en/1?x#y", "https://example.net/EN/1", "http://net", "ftp://badnet/x", None, "no address", "://", "x://h?q/r"]
    urls += [f"http://shop.test/ad/{i}" for i in range(60)] + [f"http://shop.test/item/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_templates.judge_urls(pages, rules).collect()}
    assert got[0][:4] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][:4] == ("example.net", "/EN/1", "net/", "block")
    assert got[2][:4] == ("net", "", None, "allow") and got[3][2] is None
    assert got[4][:4] == got[5][:4] == ("", "", None, "allow") and got[7][:2] == ("h", "")
    assert got[8][3:] == ("block", "/ad/*") and got[70][3:] == ("allow", "/item/*")


def test_template_with_mostly_blocked_labels_rejects_the_rest(spark):
    rows = [("h", f"/ad/{i}", 1 if i else None) for i in range(80)] + [("h", f"/ok/{i}", 0) for i in range(80)]
    pages = spark.createDataFrame(rows, "host string, path string, blocked int")
    found = url_templates.reject_templates(pages).head()
    assert found["rejected"] == ["/ad/*"]


def test_page_texts_reject_templates_that_no_rule_knows(spark):
    # Pages made up for the test: /win/ repeats one line, /news/ has running text.
    prose = "<title>x</title><p>" + " ".join(f"word{i}" for i in range(40)) + "</p>"
    spam = "<script>var a = 1;</script>" + "<p>win big money here today</p>" * 9
    rows = [(i, f"http://h.test/win/{i}", spam if i else prose) for i in range(60)]
    rows += [(100 + i, f"http://h.test/news/{i}", prose if i else spam) for i in range(60)]
    rows += [(200, "http://h.test/win/new", None), (201, "http://h.test/win/ok/", None), (202, None, spam)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = url_templates.judge_urls(pages, (("h.test/win/ok", "allow"),), html="html")
    got = {r["page_id"]: r["verdict"] for r in judged.collect()}
    assert {i for i, v in got.items() if v == "block"} == {*range(60), 200} and len(got) == len(rows)
