"""Token counts of texts, without encoding the texts.

Tokenizers split a text into pre-tokens and cut each of them into pieces by
itself. A text's tokens are therefore the sum, over its different pre-tokens,
of how often one occurs times how many pieces it has. Every different
pre-token of the corpus is counted once; the texts only look the numbers up.
The most widespread pre-tokens, a table of bounded size, travel to the texts;
for all others the texts' frequencies are joined with the full table, where no
single key is frequent any more.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtcast.llm.storage import stored
from courtcast.llm.tokens import PIECES, WORDS

# The table sent to every task holds at most so many pre-tokens of so many characters.
COMMON, COMMON_LENGTH = 1 << 17, 64
# Different pre-tokens that a task holds before it passes them on.
MAX_HELD = 100_000


class PreTokens:
    """Splits texts where the tokenizer's pieces never cross, and counts pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        special = json.loads(tokenizer_json).get("added_tokens") or []
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special):
            raise ValueError("special tokens that take in their surroundings are not supported")
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self._names = names
        self._special = re.compile("|".join(map(re.escape, names)) or "(?!)")
        # Where white space gives no tokens, words alone are fewer different pre-tokens.
        self._split = (PIECES if self.count([" \n "])[0] else WORDS).findall

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Number of pieces of each pre-token."""
        return [len(self._tokenizer.encode(p, add_special_tokens=False)) for p in pre_tokens]

    @staticmethod
    @cache
    def shared(tokenizer_json: str) -> PreTokens:
        """One splitter per process and tokenizer, kept between tasks."""
        return PreTokens(tokenizer_json)

    def frequencies(self, text: str | None) -> tuple[Counter[str], int]:
        """How often each pre-token occurs, and the number of special tokens."""
        if not text:
            return Counter(), 0
        if not any(name in text for name in self._names):
            return Counter(self._split(text)), 0
        parts = self._special.split(text)
        return Counter(p for part in parts for p in self._split(part)), len(parts) - 1


def count_pre_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``(pre_token, texts, pieces)`` for every different pre-token: in about
    how many texts it occurs, and how many tokens one occurrence gives."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = PreTokens.shared(shared.value), Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(split.frequencies(value.as_py())[0].keys())
                if len(seen) > MAX_HELD:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = PreTokens.shared(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                pieces = split.count(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pieces, pa.int32())], [*names, "pieces"])

    names = ["pre_token", "texts"]
    found = docs.select(F.col(text).cast("string")).mapInArrow(gather, "pre_token string, texts long")
    return found.groupBy("pre_token").agg(F.sum("texts").alias("texts")).mapInArrow(
        count, "pre_token string, texts long, pieces int")


def count_tokens(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                 common: int = COMMON) -> DataFrame:
    """``(key, n_bytes, n_tokens)`` for every row of ``docs``, in no order.

    Null texts count as empty: 0 bytes, 0 tokens. Rows with equal or null keys
    each keep their own count; other columns play no part and are left out, so
    their names cannot clash. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    counted = stored(count_pre_tokens(docs, tokenizer_json, text), "pre_tokens")
    widespread = (counted.where(F.length("pre_token") <= COMMON_LENGTH)
                  .orderBy(F.desc("texts"), "pre_token").limit(common).select("pre_token", "pieces").toArrow())
    known = dict(zip(widespread.column(0).to_pylist(), widespread.column(1).to_pylist(), strict=True))
    shared = spark.sparkContext.broadcast((tokenizer_json, known))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = PreTokens.shared(shared.value[0]), shared.value[1]
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                sums, ends, rest, times = [], [0], [], []
                for value in part.column(2):
                    frequencies, tokens = split.frequencies(value.as_py())
                    for pre_token, n in frequencies.items():
                        if (each := pieces.get(pre_token)) is None:
                            rest.append(pre_token)
                            times.append(n)
                        else:
                            tokens += each * n
                    sums.append(tokens)
                    ends.append(len(rest))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sums, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(rest, pa.string())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                    ["k", "n_bytes", "tokens", "rest", "times"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("k"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).cast("string").alias("t"))
    rows = rows.mapInArrow(look_up, f"k {kind}, n_bytes long, tokens long, rest array<string>, times array<int>")
    # Row numbers become lasting once they are written.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "frequencies")
    rare = (rows.select("row", F.explode(F.arrays_zip("rest", "times")).alias("f"))
            .select("row", F.col("f.rest").alias("pre_token"), F.col("f.times").alias("times"))
            .join(counted, "pre_token").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more")))
    return rows.join(rare, "row", "left").select(
        F.col("k").alias(key), "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
