"""Fill-in-the-middle training texts: move a part of each text behind the rest.

A text is cut at two line ends drawn from its id. To find them without walking
every text line by line, texts are cut into chunks where a rolling hash of the
last bytes says so. The same passage gives the same chunks wherever it stands,
so what a chunk holds (line ends and characters) is worked out once and
remembered under the chunk's content. Sums over chunks lead to the chunk with
the wanted line end, and only that one is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW, CHUNK_BITS = 16, 10  # bytes in the rolling hash; chunks average 2 ** CHUNK_BITS bytes
_BASE = 0x9E3779B1
MAX_REMEMBERED = 100_000
_INNER_BYTES = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end. Whether a chunk ends behind a byte
    depends on the ``WINDOW`` bytes up to it only."""
    if len(data) < WINDOW:
        return [len(data)] if data else []
    rolling, width, factor = np.frombuffer(data, np.uint8).astype(np.uint32), 1, _BASE
    while width < WINDOW:  # the hash of twice the width, from two neighbouring ones
        rolling = rolling[width:] + rolling[:-width] * np.uint32(factor)
        width, factor = 2 * width, factor * factor & 0xFFFFFFFF
    ends = (np.flatnonzero(rolling * np.uint32(_BASE) >> np.uint32(32 - CHUNK_BITS) == 0) + WINDOW).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


class ChunkCounts(dict):
    """Chunks to their number of line ends and of characters that start in them."""

    def __missing__(self, chunk: bytes) -> tuple[int, int]:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        counts = self[chunk] = chunk.count(b"\n"), len(chunk.translate(None, _INNER_BYTES))
        return counts


class Lines:
    """A text's lines, each with its line end, located through its chunks."""

    def __init__(self, data: bytes, known: ChunkCounts) -> None:
        self._data = data
        self._ends = chunk_ends(data)
        self._chunks = [data[a:b] for a, b in zip([0, *self._ends], self._ends)]
        counts = [known[c] for c in self._chunks]
        self._line_ends = [0, *accumulate(n for n, _ in counts)]
        self._chars = [0, *accumulate(n for _, n in counts)]
        self.count = self._line_ends[-1] + (not data.endswith(b"\n") and data != b"")

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters in the first ``lines`` lines."""
        if lines >= self.count:
            return len(self._data), self._chars[-1]
        if not lines:
            return 0, 0
        at = int(np.searchsorted(self._line_ends, lines)) - 1
        chunk, end = self._chunks[at], 0
        for _ in range(lines - self._line_ends[at]):
            end = chunk.index(b"\n", end) + 1
        start = self._ends[at] - len(chunk)
        return start + end, self._chars[at] + len(chunk[:end].translate(None, _INNER_BYTES))


def rearrange(text: str | None, key: object, known: ChunkCounts, seed: int = 7, rate: int = 100,
              spm_rate: int = 50) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, characters of prefix and middle, and the text to train on."""
    data = (text or "").encode()
    lines = Lines(data, known)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not data or h[2] % 100 >= rate or any(m.encode() in data for m in (PREFIX, SUFFIX, MIDDLE)):
        return lines.count, "plain", None, None, data
    first, last = sorted((h[0] % (lines.count + 1), h[1] % (lines.count + 1)))
    (a, a_chars), (b, b_chars) = lines.after(first), lines.after(last)
    prefix, suffix = PREFIX.encode() + data[:a], SUFFIX.encode() + data[b:]
    spm = h[3] % 100 < spm_rate
    moved = (suffix + prefix if spm else prefix + suffix) + MIDDLE.encode() + data[a:b]
    return lines.count, "spm" if spm else "psm", a_chars, b_chars - a_chars, moved


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(key, n, form, prefix_chars, middle_chars, output)`` for every row.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those
    with the suffix first; the key alone decides. Empty texts and texts that
    hold a marker stay plain, null counts as empty. Rows with equal keys are cut
    by the same draws, null keys share one. Other columns are left out, so
    their names cannot clash. An empty table gives an empty one.
    """
    names = ["k", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ChunkCounts()
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                keys, texts = batch.slice(i, 256).columns
                rows = [rearrange(t, k, known, seed, rate, spm_rate)
                        for k, t in zip(keys.to_pylist(), texts.to_pylist(), strict=True)]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([keys, *columns[:-1], columns[-1].cast(pa.string())], names)

    kind = docs.schema[key].dataType.simpleString()
    moved = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"k {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return moved.withColumnRenamed("k", key)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing stands before the first marker
    psm = F.concat(parts[1], parts[3], parts[2])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(F.concat(parts[2], parts[3], parts[1]))
