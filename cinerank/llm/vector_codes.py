"""Vector compression: every vector becomes a short code of codebook entries.

A vector's components become integers and are cut into equal parts.  Each part
position has a codebook, and a part is stored as the index of its nearest entry.
All arithmetic is in integers, so codes do not depend on how the table is
partitioned.

The nearest entry is found by Orchard's search.  Every entry has a list of the
other entries, nearest first.  A search walks down the list of its best entry so
far; a better entry sends it to that entry's list, entries it has met are marked,
and it ends at the first entry more than twice as far from the best one as the part
is: by the triangle inequality, nothing beyond can be nearer.

A round of training is one pass over the table in which tasks send only one sum per
entry.  Codebooks are small and live on the driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.keyed_joins import join_per_key
from cinerank.llm.storage import stored
from cinerank.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, index]`` is an integer vector; ``length`` is the length of whole vectors."""
    entries: np.ndarray
    length: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal integers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is present and holds finite numbers only."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)


def integer_parts(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as integers ``floor(SCALE * x)``, cut into parts: (rows, PARTS, width).

    A length that PARTS does not divide is filled up with zeros.  Components are held
    within a bound far above embedding values, so that squared distances fit 64 bits.
    """
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    width = -(-length // PARTS)
    bound = np.floor(np.sqrt(2.0**60 / width) / 2)
    whole = np.zeros((len(flat), PARTS * width), np.int64)
    whole[:, :length] = np.clip(np.floor(flat * SCALE), -bound, bound)
    return whole.reshape(-1, PARTS, width)


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, all entries from near to far (itself first), and their squared distances."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
    rank = gaps.copy()
    np.fill_diagonal(rank, -1)
    order = np.argsort(rank, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, 1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every part (the lower on a tie) and its squared distance."""
    order, gaps = neighbour_lists(entries)
    n = len(parts)
    best = np.zeros(n, np.int64)
    distance = ((parts - entries[0]) ** 2).sum(1)
    met = np.zeros((n, len(entries)), bool)
    met[:, 0] = True
    place = np.ones(n, np.int64)
    searching = np.arange(n if len(entries) > 1 else 0)
    while len(searching):
        at, step = best[searching], place[searching]
        within = gaps[at, step] <= 4 * distance[searching]
        searching, at, step = searching[within], at[within], step[within]
        other = order[at, step]
        place[searching] += 1
        new = ~met[searching, other]
        rows, other, at = searching[new], other[new], at[new]
        met[rows, other] = True
        found = ((parts[rows] - entries[other]) ** 2).sum(1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (other < at))
        rows = rows[nearer]
        best[rows], distance[rows], place[rows] = other[nearer], found[nearer], 1
        searching = searching[place[searching] < len(entries)]
    return best, distance


def _part_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``part, entry, n, sums``: how many parts each entry is nearest to, and their sum."""
    _, size, width = books.entries.shape

    def add_up(batches):
        sums, counts = np.zeros((PARTS, size, width), np.int64), np.zeros((PARTS, size), np.int64)
        for batch in batches:
            cut = integer_parts(batch.column(0), books.length)
            for p in range(PARTS):
                code, _ = nearest_entries(cut[:, p], books.entries[p])
                np.add.at(sums[p], code, cut[:, p])
                counts[p] += np.bincount(code, minlength=size)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(part.astype(np.int32)), "entry": pa.array(entry.astype(np.int32)),
             "n": pa.array(counts[part, entry]), "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    partial = vectors.select("embedding").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
    return partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums"))


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> Codebooks | None:
    """Codebooks fitted to ``vec_id, embedding``; None without a usable vector.

    They start as the parts of the ``entries`` vectors with the smallest ids (fewer if
    the table has fewer).  Each round replaces every entry by the floored mean of the
    parts nearest to it; an entry without parts stays.
    """
    usable = usable_vectors(vectors).select("vec_id", "embedding")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return None
    length = len(first.column("embedding")[0])
    usable = usable.where(F.size("embedding") == length)
    start = pa.array([v for v in first.column("embedding").to_pylist() if len(v) == length], pa.list_(pa.float64()))
    books = Codebooks(np.ascontiguousarray(integer_parts(start, length).transpose(1, 0, 2)), length)
    for _ in range(rounds):
        moved = books.entries.copy()
        for row in _part_sums(usable, books).collect():
            moved[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
        books = Codebooks(moved, length)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """``vec_id, label, code, error`` of every usable vector of the codebooks' length.

    ``code`` has two hex digits a part; ``error`` sums the parts' squared distances.
    """
    def encode(batches):
        for batch in batches:
            cut = integer_parts(batch.column("embedding"), books.length)
            found = [nearest_entries(cut[:, p], books.entries[p]) for p in range(PARTS)]
            digits = np.stack([code for code, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([d.tobytes().hex() for d in digits], pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    rows = usable_vectors(vectors).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding")
    rows = rows.where(F.size("embedding") == books.length) if books else rows.limit(0)
    return rows.mapInArrow(encode, "vec_id long, label int, code string, error long")


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id, embedding`` as the codebooks remember it, from ``vec_id, code``."""
    def decode(batches):
        for batch in batches:
            digits = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8).reshape(-1, PARTS)
            whole = books.entries[np.arange(PARTS), digits].reshape(len(digits), -1)[:, :books.length] / SCALE
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(whole), pa.list_(pa.float64()))],
                                             ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(decode, "vec_id long, embedding array<double>")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train codebooks on all of ``embeddings`` and encode every vector.

    Adds the error summed over each label (null labels together) and a digest of the
    codebooks.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    books = train_codebooks(vectors)
    encoded = stored(encode_vectors(vectors, books), "vector-codes")
    labels = encoded.groupBy("label").agg(F.count("*").alias("n_with_key"), F.sum("error").alias("label_error"))
    return join_per_key(encoded, labels, ["label"], encoded.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))
