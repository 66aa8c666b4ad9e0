"""Packing documents into training sequences by order-preserving dynamic programming.

The documents of a partition, in their order, are one stream of ids.  It may be
cut for free between documents, at a small penalty after a sentence, and at a
larger one inside a sentence.  Among all ways to cut the stream into windows of
at most ``size`` ids, the one with the least padding plus penalties is found in
one pass: the cost of a window that ends at ``e`` and begins at ``b`` is
``best[b] + b`` plus terms of ``e`` alone, so the best beginning is the minimum
over a sliding range, which a monotone queue keeps at hand.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.staging import tidy
from tallyloom.llm.tokens import MAX_WORDS, TextEncoder, text_encoder
from tallyloom.sources.tables import read_table

PIECE_SCHEMA = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def choose_cuts(places: list[int], penalties: list[float], size: int) -> list[int]:
    """Cut places of least total padding and penalty, from ``places[0]`` to the last place.

    ``places`` ascend by steps of at most ``size``; cutting at ``places[k]``
    costs ``penalties[k]``.
    """
    back = [0] * len(places)
    queue = deque([(penalties[0] + places[0], 0, places[0])])
    for k in range(1, len(places)):
        end = places[k]
        while queue[0][2] < end - size:
            queue.popleft()
        least, back[k], _ = queue[0]
        least += size + penalties[k]  # the cost up to here, plus this place
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, k, end))
    cuts, k = [], len(places) - 1
    while k:
        cuts.append(places[k])
        k = back[k]
    return cuts[::-1]


def _sentence_ends(encoder: TextEncoder) -> np.ndarray:
    """For each id whether its string ends a sentence or a line."""
    ends = np.zeros(encoder.tokenizer.get_vocab_size(), bool)
    for string, i in encoder.tokenizer.get_vocab().items():
        ends[i] = string.rstrip("\"')").endswith((".", "!", "?", "Ċ"))
    return ends


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 1024,
                   sentence_penalty: float = 1.0, inner_penalty: float = 12.0, inner_step: int = 16,
                   block_tokens: int = 1 << 19, keep_words: bool = True) -> DataFrame:
    """Pack every whole text, followed by ``end_id``, into sequences of at most ``size`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's ids before the piece), ``ids`` (``<u4`` bytes), ``doc_tokens``,
    and where it lies: ``sequence_id`` and ``offset``.  Each id lies in exactly
    one piece and a sequence has no gaps.  Sequences follow the order of the
    rows; no row moves to another partition, so only a partition's last
    sequence can be short.  Penalties count as so many padding ids; inside
    sentences every ``inner_step``-th place can be cut.  A NULL text counts as
    empty and has its end id only; repeated rows are packed each; other columns
    are ignored.  A task holds about ``block_tokens`` ids, or one document.
    With ``keep_words`` a Python worker remembers the ids of words for its next
    task, which saves time; without, it remembers a quarter as many and forgets
    them after each task, so that memory is free for other work.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, max_words=MAX_WORDS if keep_words else MAX_WORDS // 4)
        is_end = _sentence_ends(encoder)
        sequence = TaskContext.get().partitionId() << 33
        # Documents whose ids aren't all packed: id, ids, and how many ids are packed already.
        waiting: list[tuple[int | None, bytes, int]] = []
        held = 0

        def flush(last: bool) -> pa.RecordBatch:
            """Pack what waits; unless it is the last, the final window waits for more documents."""
            nonlocal sequence, waiting, held
            stream = np.frombuffer(b"".join([ids[4 * done:] for _, ids, done in waiting]), "<u4")
            doc_ends = np.cumsum([len(ids) // 4 - done for _, ids, done in waiting])
            price = np.full(len(stream) + 1, np.inf)
            price[::inner_step] = inner_penalty
            after = is_end[stream]
            after[:-1] &= ~after[1:]  # after the last mark of several
            price[1:][after] = sentence_penalty
            price[doc_ends] = 0
            price[0] = 0
            places = np.flatnonzero(price < np.inf)
            cuts = choose_cuts(places.tolist(), price[places].tolist(), size)
            if not last:
                cuts.pop()
            rows: list[tuple] = []
            begin, d = 0, 0
            for cut in cuts:
                offset = 0
                while offset < cut - begin:
                    doc_id, ids, done = waiting[d]
                    n = min(len(ids) // 4 - done, cut - begin - offset)
                    rows.append((doc_id, done, ids[4 * done:4 * (done + n)], len(ids) // 4, sequence, offset))
                    offset += n
                    waiting[d] = (doc_id, ids, done + n)
                    d += 4 * (done + n) == len(ids)
                begin = cut
                sequence += 1
            waiting = waiting[d:]
            held = len(stream) - begin
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(types)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py(), end_id)
                waiting.append((doc_id, ids, 0))
                held += len(ids) // 4
                if held >= block_tokens:
                    yield flush(last=False)
        if waiting:
            yield flush(last=True)
        if not keep_words:
            text_encoder.cache_clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(pack), PIECE_SCHEMA)


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 0,
                  keep_words: bool = True) -> DataFrame:
    """Pieces of ``docs`` packed into sequences of 1024, with a checksum and length in place of the ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer_file, end_id, keep_words=keep_words).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``packed_pieces`` of all ``documents``."""
    return packed_pieces(read_table(spark, folder, "documents"))
