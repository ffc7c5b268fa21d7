"""Token ids in seekable compressed files.

A file holds one independent zstandard frame per document, then a directory
frame with the document keys, then a seek table in a skippable frame: each
frame's compressed and decompressed size and the low half of the XXH64 of its
content. Readers that skip unknown frames see plain zstandard; readers that use
the table decompress only the documents they want, and check them.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.storage import open_folder, stored
from courtcast.llm.tokens import PieceEncoder
from courtcast.session import run_dir

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("check", "<u4")])
MANIFEST = "shard int, path string, documents long, tokens long"


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary file; ids take 2 bytes each where
    ``id_bytes`` is 2, else 4."""

    def __init__(self, sink: io.IOBase, id_bytes: int = 2, level: int = 3) -> None:
        self._sink, self._type = sink, np.dtype(f"<u{id_bytes}")
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._keys: list[int] = []
        self._entries: list[tuple[int, int, int]] = []

    def _frame(self, data: bytes) -> None:
        packed = self._compress(data)
        self._sink.write(packed)
        self._entries.append((len(packed), len(data), _check(data)))

    def add(self, key: int, ids: np.ndarray) -> None:
        self._keys.append(key)
        self._frame(ids.astype(self._type).tobytes())

    def finish(self) -> None:
        self._frame(struct.pack("<B", self._type.itemsize) + np.array(self._keys, "<i8").tobytes())
        table = np.array(self._entries, _ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self._entries), _HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Random access to the documents of a token file."""

    def __init__(self, source: io.IOBase) -> None:
        self._source = source
        end = source.seek(0, io.SEEK_END)
        source.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        source.seek(end - 9 - frames * _ENTRY.itemsize)
        self._table = np.frombuffer(source.read(frames * _ENTRY.itemsize), _ENTRY)
        self._starts = np.concatenate(([0], np.cumsum(self._table["compressed"], dtype=np.int64)))
        directory = self._frame(frames - 1)
        self._type = np.dtype(f"<u{directory[0]}")
        self.keys = np.frombuffer(directory, "<i8", offset=1)

    def _frame(self, number: int) -> bytes:
        _, size, check = self._table[number].tolist()
        self._source.seek(int(self._starts[number]))
        packed = self._source.read(int(self._table["compressed"][number]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=max(size, 1))
        if len(data) != size or _check(data) != check:
            raise ValueError(f"frame {number} is damaged")
        return data

    def ids(self, number: int) -> np.ndarray:
        """Ids of the document at a position of ``keys``."""
        return np.frombuffer(self._frame(number), self._type).astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write them in ascending
    key order, one file per range of keys. Returns the manifest.

    A null text is empty, a null key is stored as the smallest long, rows with
    equal keys follow each other. Every attempt of a task writes a file of its
    own name; only files of attempts that succeeded are in the manifest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(shared.value)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.tokens.zst"
        documents = tokens = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as sink:
            writer = TokenFileWriter(sink, id_bytes)
            for batch in batches:
                for i in range(0, batch.num_rows, 256):
                    part = batch.slice(i, 256)
                    for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                        ids = np.frombuffer(encoder.encode(t) + struct.pack("<I", end_id), "<u4")
                        writer.add(-(1 << 63) if k is None else k, ids)
                        documents, tokens = documents + 1, tokens + len(ids)
            writer.finish()
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{name}"],
                                          "documents": [documents], "tokens": [tokens]})

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias(text))
               .repartitionByRange(partitions, F.col(key).asc_nulls_first()).sortWithinPartitions(F.col(key).asc_nulls_first()))
    return stored(ordered.mapInArrow(run, MANIFEST), "token_manifest").where("documents > 0")


def read_token_files(manifest: DataFrame, describe: Callable[[int, int, np.ndarray], tuple], schema: str) -> DataFrame:
    """Read every document back. ``describe(key, start, ids)`` makes the row;
    ``start`` counts the ids of all documents before it. One task reads one
    file; the running total is over one row per file."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def rows(path: str, start: int) -> Iterable[tuple]:
        system, inner = open_folder(path)
        with system.open_input_file(inner) as source:
            reader = TokenFileReader(source)
            for number, key in enumerate(reader.keys.tolist()):
                ids = reader.ids(number)
                yield describe(key, start, ids)
                start += len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(rows(row["path"], row["start"]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    names = [c.strip().split()[0] for c in schema.split(",")]
    return files.repartition(max(manifest.count(), 1)).mapInArrow(run, schema)


def token_file_summary(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` to token files, read them back, and give each document's
    start, number of ids and the CRC-32 of its ids as 32-bit integers."""
    manifest = write_token_files(docs, run_dir(docs.sparkSession, "tokens"), tokenizer_json, end_id)
    return read_token_files(manifest, lambda key, start, ids: (key, start, len(ids), zlib.crc32(ids.tobytes())),
                            "doc_id long, start long, n_tokens long, ids_crc32 long")
