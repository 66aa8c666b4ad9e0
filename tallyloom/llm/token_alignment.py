"""Alignment of two tokenizers' ids over the same texts, and how often their tokens end together.

Each text is tokenized in full by both.  The places where tokens of both sides
end cut the ids into groups; they come from running sums over the tokens'
lengths, so a whole text is aligned by a few array operations.

Two tokens that end at one place are linked.  One of them is then a suffix of
the other, so there are at most as many kinds of links as the bytes of both
vocabularies together: the table of their counts has a fixed bound, however
large the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import stage, tidy
from tallyloom.llm.tokens import text_encoder
from tallyloom.sources.tables import read_table

# Words remembered by a task: about 100 MB.
MAX_WORDS = 500_000
# A batch of results holds about so many bytes of text, or one document.
_BLOCK = 1 << 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


class Aligner:
    """Aligns the ids of both tokenizers over a text.

    ``byte_file`` is a ``tokenizers`` JSON file of a byte-level BPE,
    ``piece_file`` a ``sentencepiece`` model that puts a space before a text.
    """

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = text_encoder(byte_file, plain=True, max_words=MAX_WORDS)
        letters = {ord(letter): byte for byte, letter in self.encoder.letters.items()}
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.a_bytes[i] = entry.translate(letters).encode("latin-1", "replace")
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = [
            bytes([int(byte[1], 16)]) if (byte := re.fullmatch("<0x(..)>", piece)) else piece.replace("▁", " ").encode()
            for piece in map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))]
        self.a_sizes, self.b_sizes = (np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes))
        # Every id after each mark: within a side, before a group, and between its sides.
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.marked = [f"{mark}{i}" for mark in ",;|" for i in range(self.size)]

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Numbers of ids on both sides and of groups, the groups, and the links as ``<i8``: one id in each half."""
        nothing = 0, 0, 0, "", b""
        if not text:
            return nothing
        whole = " " + text
        a = np.frombuffer(self.encoder.ids(whole), "<u4").astype(np.int64)
        b = np.array(self.pieces.encode(text), np.int64)
        whole = whole.encode()
        if any(b"".join(map(known.__getitem__, ids.tolist())) != whole for known, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return nothing
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        place = np.searchsorted(b_ends, a_ends)
        shared = np.flatnonzero(b_ends[place] == a_ends)
        place = place[shared]
        links = (a[shared] << 32 | b[place]).astype("<i8").tobytes()
        # In the groups' text a token stands after all tokens of earlier groups, those of the second side after the first's.
        a_past, b_past = np.append(0, shared + 1), np.append(0, place + 1)
        a_at = np.arange(len(a)) + np.repeat(b_past[:-1], np.diff(a_past))
        b_at = np.arange(len(b)) + np.repeat(a_past[1:], np.diff(b_past))
        a[a_past[:-1]] += self.size
        b[b_past[:-1]] += 2 * self.size
        order = np.empty(len(a) + len(b), np.int64)
        order[a_at], order[b_at] = a, b
        groups = "".join(map(self.marked.__getitem__, order.tolist()))[1:]
        return len(a), len(b), len(shared), groups, links


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this process, which keeps its words from one task to the next."""
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the ids of two tokenizers over every whole text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, the
    numbers of ids of the byte-level and the piece tokenizer; ``n_groups`` and
    ``groups``, the shortest runs of ids that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, the pairs of tokens that end
    together, as ``<i8`` numbers with one id in each half.  Both read the text
    after a space; strings of special tokens are ordinary text.  A text that is
    NULL or empty, or that a tokenizer doesn't give back byte for byte, has no
    ids, groups or links.  Repeated rows are aligned each; other columns are
    ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                rows.append((doc_id, *both.align(text)))
                size += len(text)
                if size >= _BLOCK:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(align), ALIGNED)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, so that few links are held at once."""
    for batch in batches:
        yield from [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``link``, ``n`` and ``best``.

    ``best`` tells whether no other link of the same piece is more frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _slices(batches):
            here = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8")
            links, place = np.unique(np.concatenate([links, here]), return_inverse=True)
            sums = np.bincount(place[len(counts):], minlength=len(links))
            sums[place[:len(counts)]] += counts
            counts = sums
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], names=["link", "n"])

    counted = aligned.select("links").mapInArrow(tidy(count), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))))
    return counted.select("link", "n", (F.col("n") == most).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its links, with ``n_links``, ``n_best`` and ``count_sum``: their number, how many of them are
    the best of their piece, and the sum of their ``counts``."""
    table = counts.toPandas().sort_values("link")  # bounded by the vocabularies
    table = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("link", "n", "best")])
    kept = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in _slices(batches):
            links = batch.column("links").to_pylist()
            ends = np.append(0, np.cumsum([len(x) // 8 for x in links], dtype=np.int64))
            at = np.searchsorted(known, np.frombuffer(b"".join(links), "<i8"))
            sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *map(pa.array, [np.diff(ends), *sums])],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(rate, f"{schema}, n_links long, n_best long, count_sum long")


def align_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two public tokenizers over all ``documents`` and describe each document's groups and links.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` (empty
    for a text without ids), ``n_links``, ``n_best`` and ``count_sum``.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"),
                           os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = stage(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "aligned")
    return rate_links(aligned, count_links(aligned))
