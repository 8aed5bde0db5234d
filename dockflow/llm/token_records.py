"""Token sequences in length-delimited binary records with an offset index.

``write_sequences`` tokenizes documents and writes one binary file per range
of document ids. A record is::

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the length field
    payload           1 byte (0 if the document has no id), the id as int64,
                      then the token ids as uint16
    check    uint32   masked CRC-32 of the payload

all little-endian. A mask keeps a checksum that is stored inside other
checksummed data from cancelling out. The index is a Parquet table with one
row per record (file, byte offset, size), so a training job can shuffle index
rows and seek to single records, or read the files through.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm import files, tokens, words
from dockflow.llm.batches import to_batch

_LENGTH, _CHECK, _ID = "<Q", "<I", "<?q"
_ID_BYTES = struct.calcsize(_ID)
INDEX_SCHEMA = "part int, file string, doc_id long, byte_offset long, byte_size long, first_token long, n_tokens long"
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack(_LENGTH, len(payload))
    return b"".join((length, struct.pack(_CHECK, masked_crc(length)), payload, struct.pack(_CHECK, masked_crc(payload))))


def read_frames(stream) -> Iterator[bytes]:
    """Payloads of a stream of records; raises ``ValueError`` on damage."""
    while length := stream.read(8):
        check = stream.read(4)
        if len(length) < 8 or check != struct.pack(_CHECK, masked_crc(length)):
            raise ValueError("damaged record length")
        payload = stream.read(struct.unpack(_LENGTH, length)[0])
        if stream.read(4) != struct.pack(_CHECK, masked_crc(payload)):
            raise ValueError("damaged record payload")
        yield payload


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Tokenize ``docs`` and write them to ``folder`` in ascending id order.

    Every document gives one record that ends with ``end_id``; a null or empty
    text gives that id alone. Rows without an id come first; rows that share
    an id stay next to each other. Other columns are ignored. Returns the
    index, read back from ``folder``/index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u2").tobytes()
        part = TaskContext.get().partitionId()
        out, place, first = None, 0, 0
        try:
            for batch in batches:
                for piece in words.slices(batch, "text"):
                    if out is None:
                        uri, out = files.create(f"{folder}/records", f"part-{part:06d}", ".rec")
                    rows = []
                    for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                        ids = encoder.encode(text) + end
                        record = frame(struct.pack(_ID, doc_id is not None, doc_id or 0) + ids)
                        out.write(record)
                        rows.append((part, uri, doc_id, place, len(record), first, len(ids) // 2))
                        place, first = place + len(record), first + len(ids) // 2
                    yield to_batch(rows, INDEX_SCHEMA)
        finally:
            if out is not None:
                out.close()

    spark = docs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange(n, F.col("doc_id").asc_nulls_first()).sortWithinPartitions("doc_id")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(index: DataFrame) -> DataFrame:
    """Read the files that ``index`` names through, checking every record.

    Returns for each record its document id, the number of ids in all records
    before it, its own number of ids and their CRC-32 as 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                system, path = files.locate(uri)
                rows = []
                with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
                    for payload in read_frames(stream):
                        has_id, doc_id = struct.unpack_from(_ID, payload)
                        ids = np.frombuffer(payload, "<u2", offset=_ID_BYTES)
                        rows.append((doc_id if has_id else None, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield to_batch(rows, RECORD_SCHEMA)
                            rows = []
                if rows:
                    yield to_batch(rows, RECORD_SCHEMA)

    per_file = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("part", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(n, "part").mapInArrow(read, RECORD_SCHEMA)
