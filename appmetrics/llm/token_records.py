"""Token ids in binary record files with an offset index.

Documents are encoded where they are read, dealt out by ranges of ``doc_id`` and written in
ascending order, one file per range. A record is framed as

    length     8 bytes, of the data
    checksum   4 bytes, masked CRC-32 of the length
    data       doc_id (8 bytes, signed; the lowest one stands for null), bytes per id (1 byte), then the ids
    checksum   4 bytes, masked CRC-32 of the data

with all numbers little-endian. Ids take 2 bytes if the whole vocabulary fits, else 4. The index, a Parquet table beside the files, gives each record's file and
offset, so that a reader can fetch records in any order. Files get their name only when
complete; a task that runs again writes the same bytes to the same name.
"""

from __future__ import annotations

import math
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from appmetrics.llm.encoding import ENCODED, encoder, slices
from appmetrics.llm.storage import new_folder

#: Bytes of text whose ids go to one file.
FILE_BYTES = 64 << 20
NO_ID = -(1 << 63)
INDEX = "doc_id long, file int, offset long, n_tokens long"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that data which holds its own checksum still checks well."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """``data`` as a record."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def next_record(stream) -> bytes | None:
    """The next record's data, or None at the end. Raises ValueError on damaged or cut-off records."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError("damaged record length")
    body = stream.read(int.from_bytes(head[:8], "little") + 4)
    if len(body) != int.from_bytes(head[:8], "little") + 4 or masked(body[:-4]) != int.from_bytes(body[-4:], "little"):
        raise ValueError("damaged record data")
    return body[:-4]


def _file(folder: str, number: int) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(folder)
    return store, f"{path}/tokens-{number:06d}.bin"


def _encoded(content: str, end_id: int, bounds: np.ndarray, width: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(content)
        for batch in batches:
            for part in slices(batch, most=ENCODED):
                ids, starts = words.encode(part["text"])
                ids = ids.astype(f"<u{width}")
                documents = np.asarray(part["doc_id"].fill_null(NO_ID))
                data = [ids[a:b].tobytes() + end for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(bounds, documents, "right").astype(np.int32)), pa.array(documents),
                     pa.array(data, pa.binary())], ["file", "doc_id", "ids"])
    end = np.array([end_id], f"<u{width}").tobytes()
    return encode


def _written(folder: str, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, out = None, None
        for batch in batches:
            if number is None and batch.num_rows:
                number, at = batch["file"][0].as_py(), 0
                store, path = _file(folder, number)
                unfinished = f"{path}.{uuid.uuid4().hex}"
                out = store.open_output_stream(unfinished)
            offsets = []
            for document, ids in zip(batch["doc_id"], batch["ids"]):
                record = frame(struct.pack("<qB", document.as_py(), width) + ids.as_buffer().to_pybytes())
                offsets.append(at)
                at += out.write(record) or len(record)
            lengths = np.asarray(pa.compute.binary_length(batch["ids"]), dtype=np.int64) // width
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "file": batch["file"],
                                              "offset": pa.array(offsets, pa.int64()), "n_tokens": lengths})
        if out:
            out.close()
            store.move(unfinished, path)
    return write


def write_records(documents: DataFrame, tokenizer: str, end_id: int, folder: str,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, below ``folder``, and return the index.

    ``tokenizer`` is the JSON of a tokenizer file. A null text is an empty one. Rows with a null or a repeated ``doc_id``
    are all written; null comes first. An empty table gives an empty index and no file.
    """
    size = documents.agg(F.sum(F.octet_length("text")), F.count("doc_id")).first()
    files = max(1, math.ceil((size[0] or 0) / file_bytes))
    ranks = [k / files for k in range(1, files)]
    bounds = documents.approxQuantile("doc_id", ranks, 0.1 / files) if ranks and size[1] else []
    bounds = np.unique(np.array(bounds, dtype=np.float64).astype(np.int64))
    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    encoded = documents.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer, end_id, bounds, width), "file int, doc_id long, ids binary")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    index = encoded.repartitionById(len(bounds) + 1, F.col("file")).sortWithinPartitions("doc_id", "ids").mapInArrow(
        _written(folder, width), INDEX)
    index.write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                store, path = _file(folder, number)
                rows = []
                with store.open_input_stream(path, buffer_size=1 << 20) as stream:
                    while (data := next_record(stream)) is not None:
                        document = int.from_bytes(data[:8], "little", signed=True)
                        ids = np.frombuffer(data, f"<u{data[8]}", offset=9)
                        rows.append((None if document == NO_ID else document, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _digests(rows)
                            rows = []
                yield _digests(rows)
    return read


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_digests(index: DataFrame, folder: str) -> DataFrame:
    """Read all files and return, per record, its document, the ids before it, and its ids' number and checksum."""
    spark = index.sparkSession
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()  # one row per file
    starts = np.append(0, np.cumsum([r.n for r in totals], dtype=np.int64))
    files = spark.createDataFrame([(r.file, int(s)) for r, s in zip(totals, starts)], "file int, start long")
    return files.repartitionById(max(1, len(totals)), F.col("file") % max(1, len(totals))).mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_digests(documents: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write a corpus's records to a new shared folder and return ``read_digests`` of them."""
    folder = new_folder(documents.sparkSession, "records")
    return read_digests(write_records(documents, tokenizer, end_id, folder), folder)
