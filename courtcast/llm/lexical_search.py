"""Rank all documents for each of a set of queries, in one pass over the texts.

The search is reversed: the queries are indexed, and the documents stream
through that index. A small inverted index leads from a term to the queries
that hold it; every task keeps a heap of the best documents per query, and the
tasks' heaps are merged at the end. Queries come in blocks of bounded size, so
the index fits into every task however many queries there are.

Scores are whole numbers, a rounded form of BM25, so that equal documents tie
exactly and reruns on other machines agree.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.storage import stored

BLOCK_BYTES = 8 << 20
CELLS = 1 << 20
# Bytes of a term: ASCII letters in lower case, ASCII digits, and everything beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


class QueryIndex:
    """Terms of a block of queries, numbered, and who holds each how often."""

    def __init__(self, texts: list[str | None]) -> None:
        self.queries = len(texts)
        self.numbers: dict[bytes, int] = {}
        postings: list[list[tuple[int, int]]] = []
        for query, text in enumerate(texts):
            for term, times in Counter(terms((text or "").encode())).items():
                number = self.numbers.setdefault(term, len(postings))
                if number == len(postings):
                    postings.append([])
                postings[number].append((query, times))
        self.lengths = np.array([len(p) for p in postings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.holders = np.array([q for p in postings for q, _ in p], np.int64)
        self.times = np.array([t for p in postings for _, t in p], np.float64)

    def scores(self, documents: np.ndarray, numbers: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
        """Sum of ``weights`` per document (0 to ``count``) and query. Doubles
        hold such sums of whole numbers exactly."""
        lengths = self.lengths[numbers]
        before = np.cumsum(lengths) - lengths
        at = np.repeat(self.starts[numbers] - before, lengths) + np.arange(lengths.sum())
        cell = np.repeat(documents * self.queries, lengths) + self.holders[at]
        sums = np.bincount(cell, np.repeat(weights, lengths) * self.times[at], minlength=count * self.queries)
        return sums.reshape(count, self.queries)


def _term_counts(docs: DataFrame, index: QueryIndex) -> DataFrame:
    """Per document its number of terms, and how often it holds which of the
    index's terms."""
    shared = docs.sparkSession.sparkContext.broadcast(index.numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column(1):
                all_terms = terms(text.as_py() or b"")
                held = Counter(map(number, all_terms))
                held.pop(None, None)
                sizes.append(len(all_terms))
                found += held.keys()
                times += held.values()
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc long, n long, terms array<int>, times array<int>")


def _best_documents(counts: DataFrame, index: QueryIndex, k: int) -> DataFrame:
    """``(query, doc, score)``: the ``k`` best documents per query of each task."""
    totals = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).head()
    n_docs, n_terms = totals[0], totals[1] or 0
    holding = np.zeros(len(index.numbers), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    shared = counts.sparkSession.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        heaps: list[list[tuple]] = [[] for _ in range(index.queries)]
        floor = np.ones(index.queries)  # the least score that may still enter a heap
        step = max(CELLS // index.queries, 1)
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                docs, sizes, found, times = batch.slice(i, step).columns
                numbers, tf = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                held = np.diff(found.offsets.to_numpy())
                # Whole numbers of any size: long texts in a large corpus would overflow 64 bits.
                length = np.array([25 + 75 * n * n_docs // n_terms for n in sizes.to_pylist()], np.int64)
                part = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, held))
                scores = index.scores(np.repeat(np.arange(len(docs)), held), numbers, weights[numbers] * part, len(docs))
                if len(docs) > k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=0)[-k])
                ids = docs.to_pylist()
                for d, q in np.argwhere(scores >= floor).tolist():
                    # The larger entry ranks higher: of equal scores the smaller id, null last.
                    entry = (int(scores[d, q]), ids[d] is not None, -(ids[d] or 0))
                    if len(heaps[q]) < k:
                        heappush(heaps[q], entry)
                    else:
                        heappushpop(heaps[q], entry)
                        floor[q] = max(floor[q], heaps[q][0][0])
        best = [(q, -d if known else None, s) for q, heap in enumerate(heaps) for s, known, d in heap]
        yield pa.RecordBatch.from_arrays([pa.array([b[0] for b in best], pa.int32()), pa.array([b[1] for b in best], pa.int64()),
                                          pa.array([b[2] for b in best], pa.int64())], ["query", "doc", "score"])

    return counts.where(F.size("terms") > 0).mapInArrow(run, "query int, doc long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``(query key, rank, key, score)``: the ``k`` documents that match each
    query best, scores above 0 only, equal scores by ascending key, null last.

    Null texts have no terms; a query without a match has no rows. Repeated
    documents each take a rank. Repeated queries count once; queries that share
    a key but not a text are ranked each by itself. Empty tables give an empty
    result. Keys of documents are whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").cast("binary").alias("text"))
    queries = queries.select(F.col(query_key).alias("query_key"), F.col(query_text).cast("string").alias("query_text")).distinct()
    size = queries.agg(F.sum(F.coalesce(F.octet_length("query_text"), F.lit(0)) + 64)).head()[0] or 0
    blocks = max(-(-size // BLOCK_BYTES), 1)
    kind = queries.schema["query_key"].dataType.simpleString()
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())

    def search(block: int) -> DataFrame:
        rows = queries.where(F.pmod(F.xxhash64("query_key", "query_text"), F.lit(blocks)) == block).collect()
        index = QueryIndex([r["query_text"] for r in rows])
        names = spark.createDataFrame([(q, r["query_key"]) for q, r in enumerate(rows)], f"query int, query_key {kind}")
        if not index.numbers:
            return names.limit(0).select(F.col("query_key").alias(query_key), F.lit(0).alias("rank"),
                                         F.lit(0).cast("long").alias(key), F.lit(0).cast("long").alias("score"))
        best = _best_documents(stored(_term_counts(texts, index), "term_counts"), index, k)
        ranked = best.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        return ranked.join(F.broadcast(names), "query").select(
            F.col("query_key").alias(query_key), "rank", F.col("doc").alias(key), "score")

    return reduce(DataFrame.union, map(search, range(blocks)))
