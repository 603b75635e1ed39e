"""Token files: documents' token ids in frames that can be read one by one.

A file holds independent zstandard frames, each with the ids (little-endian
unsigned 32-bit integers) of whole documents. After them come two skippable
frames, which any zstandard reader passes over: the document index, and the
seek table of the public seekable format (compressed size, size and checksum of
every frame, then their number). A reader fetches the tail, then decompresses
only the frames that hold the documents asked for and checks each against its
checksum.

Files are numbered in ascending ``doc_id`` order, null first, equal ids by
text; each is written under a name of its own attempt and renamed when
complete, so lost executors and repeated tasks leave whole files only. Null ids
count as no tokens. An empty table gives no file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.plans.session import saved
from eventlake.sources.store import default_fs, full_uri, open_fs
from eventlake.tasks import ship_by_value

ship_by_value(__name__)

# Magic numbers of skippable frames and of the seek table's end; its descriptor says that checksums are kept.
INDEX_MAGIC, SEEK_MAGIC, SEEK_END, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
# A frame is closed once it holds this many bytes of ids; a longer document has a frame of its own.
FRAME_BYTES = 1 << 20

INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("frame", pa.int32())])
FILES = "file int, path string, documents long, tokens long"
ROWS = "doc_id long, start long, n_tokens long, token_ids binary"


class TokenFileWriter:
    """Writes one token file to an open binary stream."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.parts: list[bytes] = []
        self.held = 0
        self.seek: list[bytes] = []
        self.index: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if self.held and self.held + len(ids) > self.frame_bytes:
            self._close_frame()
        self.index.append((doc_id, len(ids) // 4, len(self.seek)))
        self.parts.append(ids)
        self.held += len(ids)

    def _close_frame(self) -> None:
        data = b"".join(self.parts)
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.seek.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.parts, self.held = [], 0

    def finish(self) -> None:
        if self.parts:
            self._close_frame()
        columns = zip(*self.index) if self.index else ([], [], [])
        table = pa.table([pa.array(c, f.type) for c, f in zip(columns, INDEX)], schema=INDEX)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, INDEX) as writer:
            writer.write_table(table)
        index = self.compressor.compress(sink.getvalue())
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index) + 4) + index + struct.pack("<I", len(index)))
        body = b"".join(self.seek) + struct.pack("<IBI", len(self.seek), CHECKSUMS, SEEK_END)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(body)) + body)


class TokenFileReader:
    """Reads documents of one token file; ``file`` is seekable."""

    def __init__(self, file):
        self.file = file
        file.seek(0, 2)
        size = file.tell()
        count, flags, end = struct.unpack("<IBI", self._at(size - 9, 9))
        if end != SEEK_END or not flags & CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        table = size - 9 - 12 * count
        self.seek = np.frombuffer(self._at(table, 12 * count), dtype="<u4").reshape(count, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.seek[:, 0], dtype=np.int64)])
        tail = table - 8
        length = struct.unpack("<I", self._at(tail - 4, 4))[0]
        packed = zstandard.ZstdDecompressor().decompress(self._at(tail - 4 - length, length), max_output_size=1 << 31)
        self.index = pa.ipc.open_stream(packed).read_all().to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)

    def _at(self, position: int, length: int) -> bytes:
        self.file.seek(position)
        return self.file.read(length)

    def frame(self, k: int) -> bytes:
        """The ids of frame ``k``; an error if they don't match their checksum."""
        packed, length, checksum = (int(x) for x in self.seek[k])
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[k]), packed), max_output_size=length)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, tokens before it in the file, ids)`` of the wanted documents, or of all, in file order."""
        rows = self.index.assign(before=self.index["n_tokens"].cumsum() - self.index["n_tokens"])
        first = rows.groupby("frame")["before"].transform("min")
        rows["at"] = (rows["before"] - first) * 4
        if wanted is not None:
            rows = rows[rows["doc_id"].isin(list(wanted))]
        for k, group in rows.groupby("frame", sort=True):
            data = self.frame(int(k))
            for doc_id, n, before, at in zip(group["doc_id"], group["n_tokens"], group["before"], group["at"]):
                yield (None if doc_id is pd.NA else int(doc_id)), int(before), data[at : at + 4 * n]


def write_token_files(docs: DataFrame, folder: str, encode, text: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write all documents as token files in ``folder``; return the table of files, in order.

    ``encode()`` is called once per task and gives the function from a text
    (null: empty) to its ids as bytes. Texts move once, to be dealt out in
    ``doc_id`` order; ids are made where they are written.
    """
    folder = full_uri(folder.rstrip("/"), default_fs(docs.sparkSession))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, number, tokens = None, TaskContext.get().partitionId(), 0
        for batch in batches:
            if writer is None and batch.num_rows:
                to_ids = encode()
                uri = f"{folder}/part-{number:06d}.tokens"
                fs, final = open_fs(uri)
                fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                own = f"{final}.{uuid.uuid4().hex}"
                out = fs.open_output_stream(own)
                writer = TokenFileWriter(out, frame_bytes)
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = to_ids(value.as_py() or "")
                tokens += len(ids) // 4
                writer.add(doc_id, ids)
        if writer is not None:
            writer.finish()
            out.close()
            fs.move(own, final)
            yield pa.RecordBatch.from_pydict(
                {"file": pa.array([number], pa.int32()), "path": [uri], "documents": [len(writer.index)], "tokens": [tokens]}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    return saved(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the files: ``doc_id, start, n_tokens, token_ids``; ``start`` counts the ids of all before.

    ``files`` is the table that ``write_token_files`` returns, one small row per file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"]):
                fs, p = open_fs(path)
                with fs.open_input_file(p) as file:
                    rows, held = [], 0
                    for doc_id, before, ids in TokenFileReader(file).read():
                        rows.append((doc_id, int(base) + before, len(ids) // 4, ids))
                        held += len(ids)
                        if held > 8 * FRAME_BYTES:
                            yield _frame(rows)
                            rows, held = [], 0
                    if rows:
                        yield _frame(rows)

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # A task for each file: their rows are small, so a number left to Spark would be one.
    dealt = based.select("file", "path", "base").repartitionByRange(max(1, files.count()), "file")
    return dealt.mapInPandas(read, ROWS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "token_ids"])
    return table.astype({"doc_id": "Int64"})
