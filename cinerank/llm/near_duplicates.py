"""Near-duplicate documents by weighted MinHash of word shingles.

A document is the multiset of its five-word shingles, and two documents are near
duplicates when the overlap of their multisets (sum of minima over sum of maxima)
is at least 0.8.

1. Texts with equal words are one text from here on, so copies cost nothing more.
2. Every text gets a signature by weighted MinHash (BagMinHash: hierarchical
   Poisson processes over discretised weights).  Texts that agree on a band of
   registers meet in a bucket.
3. In a bucket, texts are compared with a few hubs, not all with all.  Links join
   texts into classes; only buckets that still hold several classes go on, with
   sixteen times the hubs, until every pair of texts in different classes has been
   compared or ruled out by a bitmap of each text.  A huge group of near copies thus
   costs a few comparisons a text.
4. Where the next pass would cost more than sorting all shingles of the texts left,
   these are crowds that look alike, such as pages of one template.  They move to new
   buckets, one for each of a text's rarest shingles: similar texts always share one,
   pages that have only their template in common do not.

Comparisons are exact: both multisets are intersected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.keyed_joins import join_per_key
from cinerank.llm.textblocks import RunHashes, long_array, mix, text_blocks, text_bytes, words
from cinerank.llm.storage import stored
from cinerank.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
REGISTERS = BANDS * BAND_ROWS
BIT_WORDS = 16
ROUNDING = 1e-6
#: Comparing two bitmaps takes about this much less time than sorting one shingle into buckets.
PAIRS_PER_UNIT = 10

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: row, hash, count; and a key of each text's word sequence.

    Words are separated by ASCII white space and compared as written.  A text of
    one to four words is one shingle, and a text without words has none.
    """
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    starts, ends, rows = words(data, offsets)
    word = RunHashes(data)(starts, ends)
    first = np.searchsorted(rows, np.arange(n + 1))
    place = (np.arange(len(rows)) - first[rows] + 1).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mix(word + place * _STEP)))
    key = mix(sums[first[1:]] - sums[first[:-1]])

    size = np.diff(first)
    count = np.where(size > 0, np.maximum(size - SHINGLE_WORDS + 1, 1), 0)
    row = np.repeat(np.arange(n), count)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    padded = np.append(word, np.zeros(SHINGLE_WORDS, np.uint64))
    shingle = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < first[row + 1]
        shingle = mix(shingle + np.where(inside, padded[at + k], 0) + np.uint64(k + 1))
    order = np.lexsort((shingle, row)) if n > 1 else np.argsort(shingle)
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    begin = np.flatnonzero(new)
    return row[begin], shingle[begin], np.diff(np.append(begin, len(row))), key


def weighted_minhash(rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, n: int,
                     registers: int = REGISTERS) -> np.ndarray:
    """Signatures whose registers agree with the probability of the weighted Jaccard similarity.

    Every unit of an element's count stands for a Poisson process of marked
    points in time.  The units form a hierarchy of octaves, 0, 1, 2-3, 4-7 and so
    on, each with one process at the octave's whole rate; points that fall on
    units beyond the count are thinned out.  A point lands in a random register,
    and a register keeps its earliest point.  Time advances per document only
    until all its registers are filled, so heavy elements and long documents cost
    little more.
    """
    octaves = np.where(counts > 1, np.floor(np.log2(np.maximum(counts - 1, 1))).astype(np.int64) + 2, 1)
    source = np.repeat(np.arange(len(rows)), octaves)
    octave = np.arange(len(source)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    row, weight = rows[source], counts[source]
    width = np.where(octave > 0, 2.0**(octave - 1), 1.0)
    first_unit = np.where(octave > 0, width, 0.0)
    seed = mix(elements[source] + octave.astype(np.uint64) * _STEP)
    step = np.zeros(len(row), np.uint64)
    clock = np.zeros(len(row))

    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    total = np.bincount(rows, counts, n)
    horizon = registers * (np.log(registers) + 2) / np.maximum(total, 1)
    active = np.arange(len(row))
    while len(active):
        running = active
        while len(running):
            ahead = int(np.clip(200_000 // len(running), 1, 64))
            k = step[running, None] + np.arange(1, ahead + 1, dtype=np.uint64)
            draw = mix(seed[running, None] + k * _STEP)
            uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
            time = clock[running, None] + np.cumsum(-np.log(uniform), 1) / width[running, None]
            mark = mix(draw)
            unit = first_unit[running, None] + width[running, None] * ((mark >> np.uint64(32)).astype(np.float64) / 2.0**32)
            counted = (time <= horizon[row[running], None]) & (unit < weight[running, None])
            slot = (row[running, None] * registers + ((mark & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64))[counted]
            when, what = time[counted], draw[counted]
            np.minimum.at(earliest, slot, when)
            best = when == earliest[slot]
            winner[slot[best]] = what[best]
            step[running] += np.uint64(ahead)
            clock[running] = time[:, -1]
            running = running[time[:, -1] <= horizon[row[running]]]
        unfilled = np.isinf(earliest).reshape(n, registers).any(1) & (total > 0)
        active = active[unfilled[row[active]]]
        if len(active):
            # start these documents over with twice the time: points beyond the horizon were passed by
            horizon[unfilled] *= 2
            step[active], clock[active] = 0, 0
    return winner.reshape(n, registers)


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, bands``: a key of the word sequence and one hash per band of registers."""
    def sign(batches):
        for block in text_blocks(batches):
            n = block.num_rows
            rows, elements, counts, key = shingles(block.column("text"))
            registers = weighted_minhash(rows, elements, counts, n).reshape(n, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
            for k in range(BAND_ROWS):
                band = mix(band * _STEP + registers[:, :, k])
            ends = np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), long_array(key.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), long_array(band.ravel().view(np.int64)))],
                ["doc_id", "text_key", "bands"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, text_key long, bands array<long>")


def shingle_units(documents: DataFrame) -> DataFrame:
    """``text_key, size, units, bits0, bits1, ...`` of every text.

    ``units`` is the multiset of shingles as a set, the i-th copy of a shingle
    being its own unit; ``size`` counts them, and the bits are the parities of
    units that hash to each place of a bitmap.
    """
    places = 64 * BIT_WORDS
    names = [f"bits{i}" for i in range(BIT_WORDS)]

    def split(batches):
        for block in text_blocks(batches):
            n = block.num_rows
            rows, elements, counts, key = shingles(block.column("text"))
            source = np.repeat(np.arange(len(rows)), counts)
            copy = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
            units = mix(elements[source] + copy.astype(np.uint64) * _STEP)
            size = np.bincount(rows[source], minlength=n)
            place = rows[source] * places + (units % np.uint64(places)).astype(np.int64)
            odd = (np.bincount(place, minlength=n * places) & 1).astype(np.uint8).reshape(n, places)
            bits = np.packbits(odd, axis=1).view(np.int64)
            ends = np.append(0, np.cumsum(size)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [long_array(key.view(np.int64)), long_array(size),
                 pa.ListArray.from_arrays(pa.array(ends), long_array(units.view(np.int64))),
                 *(long_array(np.ascontiguousarray(b)) for b in bits.T)], ["text_key", "size", "units", *names])

    return documents.select(F.col("text").cast("string")).mapInArrow(
        split, "text_key long, size long, units array<long>, " + ", ".join(f"{b} long" for b in names))


def similar_pairs(pairs: DataFrame, units: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs ``a, b`` of text keys whose multiset overlap reaches ``similarity``."""
    side = lambda name: units.select(F.col("text_key").alias(name), F.col("units").alias(f"{name}_units"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    shared = F.size(F.array_intersect("a_units", "b_units"))
    union = F.size("a_units") + F.size("b_units") - shared
    return both.where(shared + ROUNDING >= similarity * union).select("a", "b")


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes of ``text_key, class`` that ``links`` of text keys connect.

    Each pass moves every class to its smallest neighbour.  Keys are hashes, so
    a fixed share of the classes disappears in each pass, whatever their shape.
    """
    of = lambda name: classes.select(F.col("text_key").alias(name), F.col("class").alias(f"{name}_class"))
    edges = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))
    edges = stored(edges.where("a != b").distinct(), "class-links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"), "class-moves")
        move = lambda df, name: df.join(moves.withColumnRenamed("a", name), name, "left").withColumn(
            name, F.coalesce("to", name)).drop("to")
        classes = stored(move(classes, "class").select("text_key", "class"), "text-classes")
        edges = stored(move(move(edges, "a"), "b").where("a != b").distinct(), "class-links")
    return classes


def few_differences(size: str, bits: str, other_size: str, other_bits: str, similarity: float):
    """False only for texts that cannot be similar: their bitmaps differ in too many bits.

    Every bit tells whether an even or odd number of units hash to it, so two sets
    differ in at least as many units as their bitmaps in bits.
    """
    differing = sum((F.bit_count(F.col(f"{bits}{i}").bitwiseXOR(F.col(f"{other_bits}{i}"))) for i in range(BIT_WORDS)),
                    F.lit(0))
    return differing * (1 + similarity) <= (1 - similarity) * (F.col(size) + F.col(other_size)) + ROUNDING


def rare_unit_buckets(texts: DataFrame, units: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``bucket, text_key``: buckets of ``texts`` (``text_key``) in which all their similar pairs meet.

    With the units of every text ordered from rare to frequent, the first unit two
    similar texts share stands early in both: at most 1 - similarity of the way into
    the larger text and still earlier in the smaller one.  So only the early units
    make buckets, and only where one text has the unit early enough to be the smaller.
    """
    crowd = stored(units.join(texts, "text_key", "left_semi").select(
        "text_key", "size", F.explode("units").alias("bucket")), "crowd-units")
    found = crowd.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("n_with_key", F.col("n"))
    shared = join_per_key(crowd, stored(found, "shared-units"), ["bucket"], crowd.count())
    own = Window.partitionBy("text_key")
    place = F.row_number().over(own.orderBy("n", "bucket")) + F.col("size") - F.count("*").over(own)
    within = lambda share: F.col("place") <= F.col("size") - F.ceil(share * F.col("size") - ROUNDING) + 1
    early = stored(shared.withColumn("place", place).where(within(similarity)).select(
        "bucket", "text_key", within(2 * similarity / (1 + similarity)).alias("smaller")), "early-units")
    useful = early.groupBy("bucket").agg(F.count("*").alias("n"), F.max("smaller").alias("any")).where("n > 1 and any")
    return early.join(useful, "bucket", "left_semi").select("bucket", "text_key")


def text_classes(members: DataFrame, units: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_key, class`` of the texts that share buckets (``bucket, text_key, popularity``).

    ``units`` also has each text's ``size`` and bitmap.
    The first hub of a bucket is its most popular text, the one that meets most
    others: in a group of near copies that is the one closest to the original.
    """
    classes = stored(members.select("text_key", F.col("text_key").alias("class")).distinct(), "text-classes")
    members = members.join(units.drop("units"), "text_key")
    hubs_wanted, regrouped = 1, False
    while True:
        placed = members.join(classes, "text_key")
        sizes = placed.groupBy("bucket", "class").agg(
            F.count("*").alias("n"), F.max(F.struct("popularity", "text_key")).alias("first"))
        buckets = sizes.groupBy("bucket").agg(
            F.max_by("class", F.struct("n", "class")).alias("main"), F.max("first").alias("first"),
            (F.sum("n") - F.max("n")).alias("n_others"), F.count("*").alias("n_classes")).where("n_classes > 1")
        draw = F.pmod(F.xxhash64("text_key", F.lit(hubs_wanted)), F.lit(1 << 30)) / (1 << 30)
        wanted = F.when(F.col("n_others") < 8, 8).otherwise(hubs_wanted - 1)
        is_hub = (F.col("text_key") == F.col("first.text_key")) | (
            (F.col("class") != F.col("main")) & (F.col("n_others") * draw < wanted))
        opened = stored(placed.join(buckets, "bucket").select(*members.columns, "class", is_hub.alias("is_hub")),
                        "open-buckets")
        work = opened.groupBy("bucket").agg(
            (F.count("*") * F.count_if("is_hub")).alias("pairs"), F.sum("size").alias("units")).agg(
            F.sum("pairs").alias("pairs"), F.sum("units").alias("units")).first()
        if work.pairs is None:
            return classes
        if not regrouped and work.pairs > PAIRS_PER_UNIT * work.units:
            regrouped = True
            texts = opened.drop("bucket", "class", "is_hub").distinct()
            members = stored(rare_unit_buckets(texts, units, similarity).join(texts, "text_key").select(*members.columns),
                             "bucket-members")
            hubs_wanted = 16
            continue
        hubs = opened.where("is_hub").toDF(*(f"hub_{c}" for c in opened.columns))
        meet = (F.col("bucket") == F.col("hub_bucket")) & (F.col("class") != F.col("hub_class"))
        pairs = opened.join(hubs, meet & few_differences("size", "bits", "hub_size", "hub_bits", similarity))
        pairs = pairs.select(F.least("text_key", "hub_text_key").alias("a"),
                             F.greatest("text_key", "hub_text_key").alias("b")).distinct()
        classes = merge_classes(classes, similar_pairs(pairs, units, similarity))
        members = opened.where("not is_hub").drop("class", "is_hub")
        hubs_wanted *= 16


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, class_id, n_in_class`` for every row of ``doc_id, text``.

    ``class_id`` is the smallest id in the class.  Texts with equal words are
    always in one class, among them all null and empty texts.  Rows may repeat,
    and a null id stays null (a class of null ids only has a null ``class_id``).
    """
    signed = stored(signatures(documents), "signatures")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = texts.select(F.explode("bands").alias("bucket"), "text_key", "doc_id")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "bucket"), "bucket-members")
    compared = stored(members.groupBy("text_key", "doc_id").agg(F.sum("n").alias("popularity")), "texts-to-compare")
    wanted = compared.select(F.col("doc_id").alias("__wanted"))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    rows = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("__wanted")), "left_semi")
    units = stored(shingle_units(rows).dropDuplicates(["text_key"]), "shingle-units")
    classes = text_classes(members.select("bucket", "text_key").join(compared.drop("doc_id"), "text_key").select(
        "bucket", "text_key", "popularity"), units)
    placed = signed.select("doc_id", "text_key").join(classes, "text_key", "left").withColumn(
        "class", F.coalesce("class", "text_key"))
    ids = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_in_class"))
    return placed.join(ids, "class").select("doc_id", "text_key", "class_id", "n_in_class")


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate class, with all its columns.

    Rows that repeat both id and text count as one document.  The list of ids to keep
    grows with the table, so it always meets the documents in a merge join.
    """
    placed = duplicate_classes(documents).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    first = stored(placed.groupBy("doc_id").agg(F.count("*").alias("n")), "first-of-class")
    named = first.select(F.col("doc_id").alias("__first")).hint("merge")
    kept = documents.join(named, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")
    if first.where("n > 1").isEmpty():
        return kept
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).drop("__text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_in_class")
