"""The corpus operators applied to the stored tables, with production parameters.

Every function takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import (fill_middle, lexical_search, mixing, packing, quality, secret_scan, simhash, sketches,
                           token_counts, token_files, tokens, toxicity, url_templates, warc)
from courtcast.session import run_dir

TOXIC_AT = 0.7
CONTEXT_TOKENS = 2048
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that readers marked as good."""
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    return sketches.compare_with_edits(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log_ratio")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written to seekable files and read back."""
    return token_files.token_file_summary(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its address; the texts of all pages
    teach which addresses to reject."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, html="html")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives that hold all pages."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    page = F.substring_index("target_uri", ":", -1).try_cast("long")
    return warc.read_archives(archives).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    def triples(found: pd.Series) -> list[list[tuple]]:
        return [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in found]

    @F.pandas_udf("base_sha256 string, spans string")
    def digests(found: pd.Series) -> pd.DataFrame:
        rows = triples(found)
        return pd.DataFrame({"base_sha256": [secret_scan.pattern_sha256(r) for r in rows],
                             "spans": [secret_scan.span_digest(r) for r in rows]})

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.scan_texts(_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "secrets", digests("secrets").alias("d"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"), "d.base_sha256", "d.spans")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for infilling, and of the text
    rebuilt from that."""
    moved = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
