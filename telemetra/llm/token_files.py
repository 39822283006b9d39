"""Token ids of a corpus in Arrow files of equal-length sequences.

All texts are encoded in the order of their ids, each followed by an end id, and the stream is cut into sequences of one
length. A file holds record batches with the columns

* ``ids``: a fixed-size list of token ids, so sequence ``i`` lies at a known place and is read without copying;
* ``real``: false for the padding behind a file's last text;
* ``last``: true for the end id of a text;
* ``docs``: the ids of the texts that end in the sequence.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import new_folder, save

BLANKS = re.compile(r"\s\s")
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
MOST_WORDS = 300_000


def open_place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file, given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(path)


class Encoder:
    """Encodes texts piece by piece, remembering the ids of pieces it has seen.

    A text is cut before each single space between two other characters. Byte-level tokenizers split there too and never
    merge across, so the ids are those of the whole text. The first ``MOST_WORDS`` pieces are remembered for good, later ones
    for the texts at hand.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer

        if json.loads(tokenizer)["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level tokenizer is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: list[str]) -> None:
        """Encode new pieces. A key is the piece behind its space; that of a text's first piece has a space in front."""
        plain = [x for x in keys if " " not in x]
        others = [x for x in keys if " " in x]
        texts = [x[1:] if x[0] == " " else " " + x for x in others] + [" " + " ".join(x) for x in _runs(plain, 1000)]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = np.concatenate([*found[len(others) :], np.zeros(0, np.uint32)])
        first = np.flatnonzero(self.after_space[joined])
        if len(first) != len(plain):
            raise ValueError("the tokenizer doesn't split at every space")
        sizes = [*map(len, found[: len(others)]), *np.diff(first, append=len(joined))]
        self.number.update(zip([*others, *plain], range(len(self.number), len(self.number) + len(keys)), strict=True))
        self.ids = np.concatenate([self.ids, *found[: len(others)], joined])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])

    def _forget(self, keys: list[str]) -> None:
        for x in keys:
            del self.number[x]
        self.starts = self.starts[: len(self.number) + 1]
        self.ids = self.ids[: self.starts[-1]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        keys: list[str] = []
        bounds = [0]
        for text in texts:
            if text:
                rough = BLANKS.search(text) or text[0].isspace() or text[-1].isspace()
                keys += BETWEEN_WORDS.split(text) if rough else text.split(" ")
                keys[bounds[-1]] = " " + keys[bounds[-1]]
            bounds.append(len(keys))
        k = np.fromiter(map(self.number.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(k < 0).tolist()
        new = list({keys[i] for i in missing})
        if new:
            self._learn(new)
            k[missing] = [self.number[keys[i]] for i in missing]
        size = self.starts[k + 1] - self.starts[k]
        ends = np.concatenate([[0], np.cumsum(size)])
        stream = self.ids[np.repeat(self.starts[k] - ends[:-1], size) + np.arange(ends[-1])]
        if len(self.number) > MOST_WORDS:
            self._forget(new)
        return [stream[a:b] for a, b in zip(ends[bounds[:-1]], ends[bounds[1:]], strict=True)]


def _runs(items: list[str], size: int) -> list[list[str]]:
    return [items[i : i + size] for i in range(0, len(items), size)]


@lru_cache(maxsize=1)
def encoder_for(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it has learnt from one task to the next."""
    return Encoder(tokenizer)


def file_schema(length: int, kind: pa.DataType) -> pa.Schema:
    """Columns of a token file with sequences of ``length`` ids."""
    return pa.schema([("ids", pa.list_(kind, length)), ("real", pa.list_(pa.bool_(), length)), ("last", pa.list_(pa.bool_(), length)),
                      ("docs", pa.list_(pa.int64()))])


class SequenceWriter:
    """Cuts a stream of encoded texts into sequences and writes them, ``rows`` at a time."""

    def __init__(self, sink, length: int, kind: pa.DataType, rows: int = 256) -> None:
        self.schema, self.length, self.room = file_schema(length, kind), length, length * rows
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.docs: list[int | None] = []
        self.ends: list[int] = []
        self.held = self.total = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        self.docs.append(doc)
        self.ends.append(self.held - 1)
        while self.held >= self.room:
            self._write(self.room)

    def _write(self, count: int) -> None:
        stream = np.concatenate(self.ids)
        size = -(-count // self.length) * self.length
        here = sum(e < count for e in self.ends)
        ids, last = np.zeros(size, self.schema.field("ids").type.value_type.to_pandas_dtype()), np.zeros(size, bool)
        ids[:count] = stream[:count]
        last[self.ends[:here]] = True
        of_row = np.searchsorted(np.array(self.ends[:here]), np.arange(0, size + 1, self.length))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(size) < count, last)]
        docs = pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), pa.array(self.docs[:here], pa.int64()))
        self.writer.write_batch(pa.RecordBatch.from_arrays([*columns, docs], schema=self.schema))
        self.ids, self.docs = [stream[count:]], self.docs[here:]
        self.ends = [e - count for e in self.ends[here:]]
        self.held -= count

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, id_col: str = "doc_id", text: str = "text",
                      end_id: int = 2, length: int = 2048) -> DataFrame:
    """Encode every whole text of ``docs`` into files below ``folder``; returns ``part``, ``file`` and ``n_tokens`` of each.

    tokenizer: the JSON text of a byte-level tokenizer. The files in the order of ``part`` hold the texts in ascending
    order of their ids, null ids first, and every text ends with ``end_id``, empty and null ones too. Repeated ids keep their rows.
    A file gets a name of its own for each attempt to write it; only files in the returned table count. Other columns are
    not used.
    """
    folder = (folder or new_folder(docs.sparkSession, "tokens")).rstrip("/")
    most = max([*json.loads(tokenizer)["model"]["vocab"].values(), end_id])
    kind = pa.uint16() if most < 1 << 16 else pa.uint32()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = encoder_for(tokenizer), None, ""
        end = np.array([end_id], np.uint32)
        for batch in batches:
            if writer is None and batch.num_rows:
                place, inner = open_place(folder)
                place.create_dir(inner, recursive=True)
                name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
                sink = place.open_output_stream(f"{inner}/{name}")
                writer = SequenceWriter(sink, length, kind)
            for at in range(0, batch.num_rows, 400):
                some = batch.slice(at, 400)
                for doc, ids in zip(some.column("id").to_pylist(), encoder.encode([x or "" for x in some.column("text").to_pylist()]), strict=True):
                    writer.add(doc, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [f"{folder}/{name}"], "n_tokens": [writer.total]},
                                             pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    return save(ordered.mapInArrow(run, "part int, file string, n_tokens long"), "token-files")


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, int, int]]:
    """``(id, start, tokens, crc32 of the ids as 32-bit integers)`` of each text in the record batches of a file."""
    start = count = crc = 0
    for batch in batches:
        real, last = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("real", "last"))
        ids = batch.column("ids").flatten().to_numpy()[: int(real.sum())].astype("<u4")
        done = 0
        for doc, end in zip(batch.column("docs").flatten().to_pylist(), np.flatnonzero(last) + 1, strict=True):
            crc, count = zlib.crc32(ids[done:end].tobytes(), crc), count + int(end) - done
            yield doc, start, count, crc
            start, done, count, crc = start + count, int(end), 0, 0
        crc, count = zlib.crc32(ids[done:].tobytes(), crc), count + len(ids) - done


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start``, ``n_tokens`` and ``ids_crc32`` of every text, read back from the files.

    files: the table that :func:`write_token_files` returns. Its rows, one for each file, are gathered on the driver to
    find out where each file starts.
    """
    rows = sorted((r["part"], r["file"], r["n_tokens"]) for r in files.collect())
    before = np.concatenate([[0], np.cumsum([n for *_, n in rows])]).tolist()
    spark = files.sparkSession
    known = spark.createDataFrame([(f, int(s)) for (_, f, _), s in zip(rows, before, strict=False)], "file string, first long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place, inner = open_place(file)
                with place.open_input_file(inner) as source:
                    reader = pa.ipc.open_file(source)
                    found = list(texts_of(reader.get_batch(k) for k in range(reader.num_record_batches)))
                ids, start, count, crc = zip(*found, strict=True) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([x + first for x in start], pa.int64()),
                                                  pa.array(count, pa.int64()), pa.array(crc, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"])

    return known.repartition(max(1, len(rows)), "file").mapInArrow(run, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def sequence(file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the ``real`` mask of one sequence of a file; local files are mapped into memory, not read."""
    place, inner = open_place(file)
    source = pa.memory_map(inner) if isinstance(place, fs.LocalFileSystem) else place.open_input_file(inner)
    reader = pa.ipc.open_file(source)
    first = reader.get_batch(0)
    row = reader.get_batch(number // first.num_rows).slice(number % first.num_rows, 1) if first.num_rows else first
    return row.column("ids").flatten().to_numpy(), row.column("real").flatten().to_numpy(zero_copy_only=False)
