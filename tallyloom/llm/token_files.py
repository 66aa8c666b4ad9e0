"""Token ids in directly addressable codes: any token can be read without decoding its neighbours.

A segment of ids is split into levels of one byte.  The first level holds the
low byte of every id and a bitmap with a set bit for every id that continues;
the next level holds the next byte of just those, and so on.  A rank directory
(set bits before every 512th place) says where an id continues, so reading one
token touches one byte and one bitmap word a level.

Files are Parquet, so they can lie on any storage Spark writes to and a lost
task is written again.  A row is a segment of whole documents:

- ``part``, ``part_start``: the file part and the ids before the segment in it
- ``doc_ids``, ``lengths``: its documents and their numbers of ids
- ``codes``: ``<u4`` number of levels, then per level ``<u4`` number of ids,
  their bytes, the bitmap padded to 64 bytes, and the ``<u4`` rank directory
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import tidy
from tallyloom.llm.tokens import text_encoder
from tallyloom.session import run_folder
from tallyloom.sources.tables import read_table

_RANK_STEP = 512
FILE_SCHEMA = "part int, part_start long, doc_ids array<long>, lengths array<long>, codes binary"


def encode_segment(ids: np.ndarray) -> bytes:
    """The codes of a segment's ids."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (_RANK_STEP // 8)))
        counts = np.bitwise_count(bits.reshape(-1, _RANK_STEP // 8)).sum(axis=1, dtype=np.uint32)
        ranks = np.cumsum(counts, dtype=np.uint32) - counts
        levels.append(b"".join([np.uint32(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(),
                                bits.tobytes(), ranks.astype("<u4").tobytes()]))
        rest = rest[more] >> np.uint32(8)
    return np.uint32(len(levels)).tobytes() + b"".join(levels)


class Segment:
    """A segment's ids: ``segment[i]`` reads one, ``decode()`` reads all."""

    def __init__(self, codes: bytes):
        self.levels = []
        at = 4
        for _ in range(int(np.frombuffer(codes, "<u4", 1)[0])):
            n = int(np.frombuffer(codes, "<u4", 1, at)[0])
            blocks = -(-n // _RANK_STEP)
            low = np.frombuffer(codes, np.uint8, n, at + 4)
            bits = np.frombuffer(codes, np.uint8, blocks * _RANK_STEP // 8, at + 4 + n)
            ranks = np.frombuffer(codes, "<u4", blocks, at + 4 + n + len(bits))
            self.levels.append((low, bits, ranks))
            at += 4 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (low, bits, ranks) in enumerate(self.levels):
            value |= int(low[i]) << (8 * level)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // _RANK_STEP
            before = bits[block * _RANK_STEP // 8:i >> 3]
            last = int(bits[i >> 3]) & ((1 << (i & 7)) - 1)
            i = int(ranks[block]) + int(np.bitwise_count(before).sum()) + last.bit_count()
        return value

    def decode(self) -> np.ndarray:
        values = np.empty(0, "<u4")
        for low, bits, _ in reversed(self.levels):
            deeper, values = values, low.astype("<u4")
            if len(deeper):
                values[np.unpackbits(bits, count=len(low), bitorder="little").view(bool)] |= deeper << np.uint32(8)
        return values


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      segment_tokens: int = 1 << 16, plain: bool = True) -> None:
    """Encode every whole text and write its ids, each document's followed by ``end_id``, in order of ``doc_id``.

    A NULL text counts as empty; a NULL ``doc_id`` comes first; rows of one
    ``doc_id`` follow each other in order of their text.  A segment ends with
    the document that fills it, so a document is never split.  Other columns
    are ignored.  The string of a special token in a text is ordinary text, so
    no text can end its document early; unless ``plain``, it is that token.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, plain)
        part, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        pieces: list[bytes] = []

        def segment() -> pa.RecordBatch:
            codes = encode_segment(np.frombuffer(b"".join(pieces), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(p) // 4 for p in pieces]], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                names=["part", "part_start", "doc_ids", "lengths", "codes"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                pieces.append(encoder.encode(text.as_py(), end_id))
                size += len(pieces[-1]) // 4
                if size >= segment_tokens:
                    yield segment()
                    start, size, doc_ids, pieces = start + size, 0, [], []
        if pieces:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(tidy(encode), FILE_SCHEMA)
     .write.option("parquet.block.size", 16 << 20).option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: ``doc_id``, ``start`` (ids of all documents before) and ``ids`` (``<u4`` bytes)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, codes in zip(*[batch.column(k) for k in range(4)]):
                ids = Segment(codes.as_py()).decode()
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + start.as_py()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row a file part: small whatever the number of documents.
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (files.join(F.broadcast(parts), "part")
            .select((F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "codes")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def token_file_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write ``documents`` as token files and describe each document as read back from them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file, end_id, plain=False)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
