"""Best-fit packing of documents into fixed-length training sequences.

A document goes to the open sequence whose choice leaves the squared counts of
open sequences per residual gap smallest in sum.  That keeps the gaps varied, so
later documents keep finding one they close (the sum-of-squares rule of
bin packing).  Documents are placed longest first and a new sequence opens only
when no open one has room.

Only piece lengths travel: texts are tokenized where they are read, and one
light row per piece is dealt into groups of bounded size that are packed on
their own.  A group leaves at most a few sequences partly filled, and the number
of groups grows with the corpus.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinerank.llm.textblocks import long_array, text_blocks
from cinerank.llm.tokens import default_tokenizer, encoder
from cinerank.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_DOCUMENTS = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(documents: DataFrame, tokenizer: str, max_tokens: int = SEQUENCE_TOKENS,
               end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``max_tokens``.

    Input: ``doc_id, text``; other columns are ignored.  A null or empty text is
    the end id alone, a null ``doc_id`` stays null, and repeated rows each give
    their pieces.  Output: ``doc_id, piece, start, length, ids_crc32`` and, on
    request, the ids themselves as ``ids``.
    """
    def cut(batches):
        encode = encoder(tokenizer).encode
        for block in text_blocks(batches):
            ids, offsets = encode(block.column("text"), end_id)
            lengths = np.diff(offsets)
            pieces = -(-lengths // max_tokens)
            rows = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * max_tokens
            length = np.minimum(lengths[rows] - start, max_tokens)
            begin = offsets[rows] + start
            little = ids.astype("<u4", copy=False)
            spans = list(zip(begin.tolist(), (begin + length).tolist()))
            columns = [block.column("doc_id").take(pa.array(rows)), pa.array(piece.astype(np.int32)),
                       long_array(start), long_array(length),
                       pa.array([zlib.crc32(little[a:b]) for a, b in spans], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order."""
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1)
    counts[0] = -0.5  # closing a gap removes a count and adds none
    n = 0
    for i, size in enumerate(lengths.tolist()):
        change = np.where(counts[size:] > 0, counts[:capacity + 1 - size] - counts[size:], np.inf)
        gap = size + int(change.argmin())
        if gap <= capacity and change[gap - size] < np.inf:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, number, n = capacity, n, n + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    Pieces are dealt into ``groups`` by a hash of all their columns but ``ids``.
    Offsets in a sequence run from 0 without gaps; sequence ids are unique but
    not dense.  No pieces give no sequences.
    """
    def pack(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
        table = pa.Table.from_batches(held).sort_by(order)
        sequence, offset = place(table["length"].to_numpy(), capacity)
        base = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", long_array(sequence + base))
        yield from table.append_column("offset", long_array(offset)).to_batches()

    keys = [c for c in pieces.columns if c != "ids"]
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.repartition(groups, *keys).mapInArrow(pack, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Training rows from packed pieces that carry ``ids``: ``sequence_id, doc_ids, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack whole documents; one row per piece with its sequence and offset."""
    groups = max(1, math.ceil(documents.count() / GROUP_DOCUMENTS))
    pieces = cut_pieces(documents, tokenizer or default_tokenizer(), capacity, end_id)
    return pack_pieces(pieces, groups, capacity)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
