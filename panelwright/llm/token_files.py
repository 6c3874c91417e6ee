"""Files of packed token ids as a Spark data source, for reading and writing.

A file holds the ids of many documents in a row, packed into 64-bit words (see
``packed_integers``), then an index.  The index has the id and
number of token ids of each document and the number of words of each block.  File names
begin with the number of the file and of the token ids in it, so a reader knows from the
listing alone how many ids precede each file.

``spark.read.format("token_ids").load(folder)`` gives a row per document, in any order:

* ``doc_id``;
* ``start``: ids of all documents before it in the folder;
* ``ids``: its ids as little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` reads them.
"""

from __future__ import annotations

import struct
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from panelwright.llm.packed_integers import BLOCK, pack, unpack
from panelwright.llm.storage import file_system
from panelwright.llm.tokenized_texts import shared_encoder

SCHEMA = "doc_id long, start long, ids binary"
MAGIC = b"TOKENS01"
#: The end of a file: lengths of the blocks' and the documents' part of the index, and MAGIC.
TAIL = struct.Struct("<qq8s")
#: Ids packed or unpacked at a time.
AT_ONCE = 256 * BLOCK
#: Bytes of text encoded at a time.
TEXT_AT_ONCE = 4 << 20


@dataclass
class _File(InputPartition):
    path: str
    start: int


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _table(data: bytes) -> pa.Table:
    with pa.ipc.open_stream(data) as reader:
        return reader.read_all()


def _little_endian(ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ids, "<u4")


class TokenFileReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        system, path = file_system(self.path)
        files = [x for x in system.get_file_info(FileSelector(path)) if x.is_file and x.base_name.endswith(".ids")]
        out, start = [], 0
        for file in sorted(files, key=lambda x: x.base_name):
            out.append(_File(file.path, start))
            start += int(file.base_name.split("-")[1])
        return out or [_File("", 0)]

    def read(self, partition):
        if not partition.path:
            return
        system, _ = file_system(self.path)
        with system.open_input_file(partition.path) as file:
            size = file.size()
            file.seek(size - TAIL.size)
            blocks, docs, magic = TAIL.unpack(file.read(TAIL.size))
            if magic != MAGIC:
                raise ValueError(f"{partition.path} is not a file of packed token ids")
            file.seek(size - TAIL.size - blocks - docs)
            sizes = _table(file.read(blocks))["words"].to_numpy()
            index = _table(file.read(docs))
            word = np.concatenate([[0], np.cumsum(sizes)])
            ends = np.cumsum(index["n"].to_numpy())
            doc_ids = pa.concat_arrays(index["doc_id"].chunks)
            at = 0
            while at < len(ends):
                begin = int(ends[at - 1]) if at else 0
                to = max(int(np.searchsorted(ends, begin + AT_ONCE, side="right")), at + 1)
                first, last = begin // BLOCK, -(-int(ends[to - 1]) // BLOCK)
                file.seek(int(word[first]) * 8)
                words = np.frombuffer(file.read(int(word[last] - word[first]) * 8), "<u8")
                ids = unpack(words, sizes[first:last])[begin - first * BLOCK:int(ends[to - 1]) - first * BLOCK]
                bounds = np.concatenate([[begin], ends[at:to]])
                offsets = ((bounds - begin) * 4).astype(np.int32 if len(ids) < 1 << 29 else np.int64)
                kind = pa.binary() if offsets.dtype == np.int32 else pa.large_binary()
                values = pa.Array.from_buffers(kind, to - at, [None, pa.py_buffer(offsets), pa.py_buffer(_little_endian(ids))])
                yield pa.RecordBatch.from_arrays([doc_ids.slice(at, to - at), pa.array(bounds[:-1] + partition.start), values],
                                                 names=["doc_id", "start", "ids"])
                at = to


@dataclass
class _Written(WriterCommitMessage):
    path: str


class TokenFileWriter(DataSourceArrowWriter):
    """Each task writes a file under ``_attempts``; files of tasks that succeeded are moved out of it at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        system, path = file_system(self.path)
        system.create_dir(f"{path}/_attempts", recursive=True)
        name = f"{path}/_attempts/{uuid.uuid4().hex}"
        docs, counts, sizes, waiting, total = [], [], [], [], 0
        with system.open_output_stream(name, compression=None) as out:
            def put(last: bool) -> None:
                ids = np.concatenate(waiting) if waiting else np.zeros(0, np.uint32)
                to = len(ids) if last else len(ids) // BLOCK * BLOCK
                for at in range(0, to, AT_ONCE):
                    words, size = pack(ids[at:min(at + AT_ONCE, to)].astype(np.uint64))
                    out.write(words.astype("<u8").tobytes())
                    sizes.append(size)
                waiting[:] = [ids[to:]]

            for batch in iterator:
                ids = batch.column(batch.schema.get_field_index("ids")).cast(pa.large_binary())
                bounds = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
                if bounds[-1] > bounds[0]:
                    waiting.append(np.frombuffer(ids.buffers()[2], "<u4", (bounds[-1] - bounds[0]) // 4, bounds[0]))
                docs.append(batch.column(batch.schema.get_field_index("doc_id")))
                counts.append(np.diff(bounds) // 4)
                total += int(bounds[-1] - bounds[0]) // 4
                if sum(map(len, waiting)) >= AT_ONCE:
                    put(last=False)
            put(last=True)
            if docs:
                out.write(self._index(docs, counts, sizes))
        number = TaskContext.get().partitionId()
        return _Written(f"{name}|{number:08d}-{total:015d}-{uuid.uuid4().hex}.ids" if docs else "")

    @staticmethod
    def _index(docs: list[pa.Array], counts: list[np.ndarray], sizes: list[np.ndarray]) -> bytes:
        blocks = _stream(pa.table({"words": np.concatenate([*sizes, np.zeros(0, np.int64)]).astype(np.int64)}))
        index = _stream(pa.table({"doc_id": pa.chunked_array(docs), "n": np.concatenate(counts)}))
        return blocks + index + TAIL.pack(len(blocks), len(index), MAGIC)

    def commit(self, messages):
        system, path = file_system(self.path)
        for message in messages:
            if message is not None and message.path:
                old, new = message.path.split("|")
                system.move(old, f"{path}/{new}")


class TokenFileSource(DataSource):
    @classmethod
    def name(cls):
        return "token_ids"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return TokenFileReader(self._uri())

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("a folder of token ids is written once; name a new one and use mode('append')")
        return TokenFileWriter(self._uri())

    def _uri(self) -> str:
        path = self.options["path"].rstrip("/")
        return path if ":" in path.split("/")[0] else f"file://{path}"


def register_token_files(spark: SparkSession) -> None:
    """Make the format ``token_ids`` known to the session."""
    spark.dataSource.register(TokenFileSource)


def encode_texts(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text followed by ``end_id``, in the order of the rows.

    ``definition`` is the JSON text of a byte-level tokenizer.  Special strings inside a text
    count as the tokenizer takes them by default.  A null text has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        encoder = shared_encoder(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().cumsum()
            at = 0
            while at < len(batch):
                to = max(int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TEXT_AT_ONCE, side="right")), at + 1)
                part = batch.slice(at, to - at)
                at = to
                ids, counts = encoder.encode(part.column(1))
                ends = np.cumsum(counts)
                ids = _little_endian(np.insert(ids, ends, end_id))
                offsets = np.concatenate([[0], (ends + np.arange(1, len(ends) + 1)) * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    names=["doc_id", "ids"])

    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Write the token ids of all documents to ``folder``, in ascending order of ``doc_id``.

    Only columns ``doc_id`` (an integer) and ``text`` are read.  Documents without an id come
    first; those that share an id follow each other in the order of their texts.  Every
    row is written, repeated rows included.  An empty table gives no files.
    """
    register_token_files(docs.sparkSession)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    placed = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode_texts(placed, definition, end_id).write.format("token_ids").mode("append").save(folder)
