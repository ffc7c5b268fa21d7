"""Turn the raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import mixing, packing, quality, queries, secret_scan, simhash
from courtcast.session import run_dir


def _apart(docs: DataFrame, *own: str) -> DataFrame:
    """``docs`` with the columns ``own``, and all others in one column, so that
    no column of the caller's clashes with one that an operator adds."""
    return docs.select(*own, F.struct(F.lit(None).cast("int").alias("_"), *[c for c in docs.columns if c not in own]).alias("_rest"))


def _whole(rows: DataFrame, docs: DataFrame, *own: str) -> DataFrame:
    """Rows of :func:`_apart` with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in own else F.col("_rest")[c].alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts
    do not pass; rows with null or repeated ids are judged by their own text."""
    judged = quality.judge_quality(_apart(docs, "doc_id", "text"), queries.trusted_ids(spark, sf_dir))
    return _whole(judged.where("kept"), docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.
    Null ids come last; documents with equal or null ids are told apart by text.
    Texts without words form one group."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    named = docs.withColumn("_row", row)
    groups = simhash.near_duplicate_groups(named, key="_row")
    keep = groups.where("_row = component_id").select("_row").distinct()
    return named.join(keep, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted
    again. Null texts stay null, repeated rows stay repeated."""
    masked = secret_scan.scan_texts(_apart(docs, "text")).withColumn("text", F.col("masked_text"))
    return _whole(masked, docs, "text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it. A null source
    is a source of its own; texts without words weigh nothing."""
    own = ("doc_id", "text", "source")
    mixed = mixing.mix_sources(_apart(docs, *own)).where("copies > 0")
    return _whole(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs, *own)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences. A null or
    empty text is one token; every repeat of a row has a place of its own."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result as Parquet,
    which the next one reads."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
