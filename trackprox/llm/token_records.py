"""Token ids in binary record files with an index for shuffled reads.

A data file holds records one after another:

    length of the payload   8 bytes
    masked CRC-32 of those  4 bytes
    payload                 doc_id (8 bytes), then the ids, 2 or 4 bytes each
    masked CRC-32 of it     4 bytes

An index file beside it has the place of every record, 8 bytes each. All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackprox.llm.text_bytes import slices
from trackprox.plans.materialize import keep

#: Words that a task remembers with their ids.
REMEMBERED = 800_000
#: Where white space runs on, words do not end at every space.
_LONG_SPACE = re.compile(r"\s \s|\s $")
_FILES = "part int, data string, id_bytes int, n_docs long, n_tokens long"


def _masked(data: bytes) -> int:
    """A checksum that stays useful if the data hold checksums themselves."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class Tokens:
    """Ids of whole texts from a tokenizer of the tokenizers library, as packed numbers."""

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.size = np.dtype(self.kind).itemsize
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        # The fast way gives the same ids without their places in the text.
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(ids), self.kind).tobytes()
        ends = list(accumulate((len(x) * self.size for x in ids), initial=0))
        return [data[a:b] for a, b in pairwise(ends)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id. The tokenizer never joins a word with the space
        after it, so words are encoded once, with the space before them."""
        texts = [t or "" for t in texts]
        whole = [k for k, t in enumerate(texts) if _LONG_SPACE.search(t)]
        words = [(" " + t).split(" ")[1:] for t in texts]
        first = [w[0] for w in words]
        for k in whole:
            words[k], first[k] = [""], ""
        new = list(set().union(*(w[1:] for w in words)) - self.known.keys())
        self.known.update(zip(new, self._ids([f" {w}" for w in new])))
        known = self.known.__getitem__
        out = [a + b"".join(map(known, w[1:])) + self.end
               for a, w in zip(self._ids(first), words)]
        for k, ids in zip(whole, self._ids([texts[k] for k in whole])):
            out[k] = ids + self.end
        # The words met first stay: they are the common ones.
        for word in new[:max(0, len(self.known) - REMEMBERED)]:
            del self.known[word]
        return out


_tokens: dict[tuple, Tokens] = {}


def _write(folder: str, definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(definition), end_id)
        if key not in _tokens:
            _tokens[key] = Tokens(definition, end_id)
        tokens = _tokens[key]
        files, base = pa.fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        # A name of its own for each attempt; only those of finished tasks are listed.
        name = f"{base}/{part:06d}-{uuid.uuid4().hex}"
        size, at, count, total = np.dtype(tokens.kind).itemsize, 0, 0, 0
        with files.open_output_stream(f"{name}.rec") as data, \
                files.open_output_stream(f"{name}.idx") as index:
            for batch in slices(batches, "text"):
                records, places = [], []
                for doc, ids in zip(batch["doc_id"].to_pylist(),
                                    tokens.encode(batch["text"].to_pylist())):
                    head = struct.pack("<Q", 8 + len(ids))
                    body = struct.pack("<q", doc) + ids
                    records += [head, struct.pack("<I", _masked(head)), body,
                                struct.pack("<I", _masked(body))]
                    places.append(at)
                    at += 16 + len(body)
                    total += len(ids) // size
                count += len(places)
                data.write(b"".join(records))
                index.write(np.array(places, "<u8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "data": name, "id_bytes": size, "n_docs": count, "n_tokens": total}],
            pa.schema([("part", pa.int32()), ("data", pa.string()), ("id_bytes", pa.int32()),
                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    return run


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts of ``documents`` (doc_id, text) and write them to record files in
    ``folder``, in ascending order of doc_id within and between files.

    ``folder`` has to be open to all executors; ``tokenizer`` is the path of a tokenizer's JSON
    file. Null texts are empty and consist of ``end_id``, as every text ends with it. Repeated rows
    are written again; rows without a doc_id are left out. Returns the list of files.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    files, base = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    docs = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return keep(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                    .mapInArrow(_write(folder, definition, end_id), _FILES))


def records(data: bytes, id_bytes: int, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The doc_id and ids of the records at ``places`` of a data file, in that order. Fails if a
    checksum is wrong."""
    for at in places.tolist():
        head = data[at:at + 8]
        size, = struct.unpack("<Q", head)
        body = data[at + 12:at + 12 + size]
        sums = struct.unpack("<I", data[at + 8:at + 12]) + struct.unpack(
            "<I", data[at + 12 + size:at + 16 + size])
        if sums != (_masked(head), _masked(body)):
            raise ValueError(f"damaged record at byte {at}")
        yield struct.unpack("<q", body[:8])[0], np.frombuffer(body, f"<u{id_bytes}", offset=8)


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = pa.fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            at, rows = row["before"], []
            with files.open_input_file(f"{row['data']}.rec") as data, \
                    files.open_input_file(f"{row['data']}.idx") as index:
                places = np.frombuffer(index.read(), "<u8").astype(np.int64)
                ends = np.append(places[1:], data.size())
                for k in range(0, len(places), 256):
                    lot = places[k:k + 256]
                    data.seek(int(lot[0]))
                    block = data.read(int(ends[k:k + 256][-1] - lot[0]))
                    for doc, ids in records(block, row["id_bytes"], lot - lot[0]):
                        rows.append((doc, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        at += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 4,
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_summary(files: DataFrame, folder: str) -> DataFrame:
    """Read all record files again, check them, and return for each record: doc_id, ``start`` (ids
    of all records before it), ``n_tokens`` and ``ids_crc32`` (of the ids as 32-bit numbers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: a short list. Each file is read by a task of its own.
    listed = files.filter("n_docs > 0").withColumn("before", F.coalesce(
        F.sum("n_tokens").over(before), F.lit(0)))
    return listed.repartition(max(1, files.count()), "part").mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
