"""Removal of passages that occur more than once anywhere in a corpus.

Every byte covered by a string of 200 bytes that also starts somewhere else is
removed, in all places at once.  Strings are compared by 64-bit hashes of their
bytes.

1. Equal strings share an anchor, the substring whose hash is smallest, at the
   same place.  Anchors are one or two percent of all positions, and only they
   are shuffled.  An anchor met once rules out repeats of all strings around it.
2. Where an anchor and all its surroundings are met twice, every string around it
   repeats.
3. What is left is mostly the edges of repeated passages.  One copy of each
   different surroundings of an anchor goes to one place, where its strings are
   sorted and neighbours compared.  Anchors with very many different surroundings
   are not gathered: Spark counts the hashes of their strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.storage import stored
from cinerank.llm.textblocks import RunHashes, gather_runs, long_array, mix, runs, text_blocks, text_bytes
from cinerank.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
REACH = LENGTH - ANCHOR
TOGETHER = 20_000
STRINGS_AT_ONCE = 500_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``LENGTH`` bytes: place, row, hash, and hash of their surroundings.

    A string's anchor is its substring of ``ANCHOR`` bytes with the smallest hash,
    the first one of equals, so equal strings have equal anchors at equal places.
    The surroundings are all bytes of the row that a string with this anchor can have.
    """
    n = len(data) - LENGTH + 1
    none = (np.zeros(0, np.int64),) * 4
    if n <= 0:
        return none
    hashes = RunHashes(data)
    gram = hashes.windows(ANCHOR)
    width = REACH + 1
    bits = np.uint64(max(1, len(gram).bit_length()))
    order = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)
    size = -(-len(order) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max)
    padded[:len(order)] = order
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    smallest = np.minimum(after[:n], before[width - 1:width - 1 + n])
    whole = np.ones(n, bool)
    for k in offsets[1:-1].tolist():
        whole[max(0, k - LENGTH + 1):k] = False
    chosen = np.zeros(len(gram), bool)
    chosen[(smallest[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    place = np.flatnonzero(chosen)
    row = np.searchsorted(offsets, place, "right") - 1
    start = np.maximum(place - REACH, offsets[row])
    end = np.minimum(place + LENGTH, offsets[row + 1])
    return place, row, gram[place].view(np.int64), (hashes(start, end) ^ (place - start).astype(np.uint64)).view(np.int64)


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def anchor_table(texts: DataFrame) -> DataFrame:
    """``text_key, doc_id, place, anchor, around`` of every anchor."""
    def find(batches):
        for block in text_blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            place, row, anchor, around = anchors(data, offsets)
            of = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [block.column("text_key").take(of), block.column("doc_id").take(of), long_array(place - offsets[row]),
                 long_array(anchor), long_array(around)], ["text_key", "doc_id", "place", "anchor", "around"])

    return texts.mapInArrow(find, "text_key long, doc_id long, place long, anchor long, around long")


def surroundings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key, place, anchor, left, bytes``: the bytes around the ``wanted`` anchors, ``left`` of them before it."""
    def cut(batches):
        for block in text_blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            lists = block.column("anchors")
            count = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(block.num_rows), count)
            place = lists.flatten().field("place").to_numpy()
            start = np.maximum(place - REACH, 0)
            end = np.minimum(place + LENGTH, np.diff(offsets)[row])
            flat = gather_runs(data, start + offsets[row], end - start)
            bounds = np.append(0, np.cumsum(end - start)).astype(np.int32)
            around = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [block.column("text_key").take(pa.array(row)), long_array(place), lists.flatten().field("anchor"),
                 long_array(place - start), around], ["text_key", "place", "anchor", "left", "bytes"])

    lists = wanted.groupBy("text_key", "doc_id").agg(F.collect_list(F.struct("place", "anchor")).alias("anchors"))
    named = lists.select(F.col("text_key").alias("key"), F.col("doc_id").alias("id"), "anchors")
    match = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return texts.join(named, match).select("text_key", "text", "anchors").mapInArrow(
        cut, "text_key long, place long, anchor long, left long, bytes binary")


def shared_strings(around: pa.Table) -> pa.RecordBatch:
    """Ranges ``text_key, start, end`` covered by strings that two surroundings of one anchor share.

    Strings are compared at equal distances from the anchor, a few distances at a
    time, so memory grows with the number of surroundings only.
    """
    n = around.num_rows
    data, offsets = text_bytes(around["bytes"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    left, anchor = around["left"].to_numpy(), around["anchor"].to_numpy().view(np.uint64)
    hashes = RunHashes(data)
    shared = np.zeros((n, REACH + 2), bool)
    step = max(1, 2_000_000 // n)
    for first in range(0, REACH + 1, step):
        before = np.arange(first, min(first + step, REACH + 1))
        start = (offsets[:-1] + left)[:, None] - before
        inside = (before <= left[:, None]) & (start + LENGTH <= offsets[1:, None])
        row, column = np.nonzero(inside)
        begin = start[inside]
        string = hashes(begin, begin + LENGTH) ^ mix(anchor[row] + before[column].astype(np.uint64))
        order = np.argsort(string)
        same = string[order][1:] == string[order][:-1]
        met = np.zeros(len(string), bool)
        met[order[1:][same]] = met[order[:-1][same]] = True
        shared[row[met], before[column[met]]] = True
    flat = shared.ravel()
    nearest, farthest, row = runs(flat, np.arange(0, len(flat) + 1, REACH + 2))
    place = around["place"].to_numpy()[row]
    nearest, farthest = nearest - row * (REACH + 2), farthest - 1 - row * (REACH + 2)
    return pa.RecordBatch.from_arrays(
        [around["text_key"].combine_chunks().take(pa.array(row)), long_array(place - farthest),
         long_array(place - nearest + LENGTH)], ["text_key", "start", "end"])


def string_hashes(around: DataFrame) -> DataFrame:
    """``text_key, start, string`` of every string around the given anchors.

    ``string`` hashes its bytes, the anchor and the distance to it, so a string that
    lies around two anchors does not count as its own repeat.
    """
    def spell(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, STRINGS_AT_ONCE // (REACH + 1)):
                block = batch.slice(first, STRINGS_AT_ONCE // (REACH + 1))
                data, offsets = text_bytes(block.column("bytes").cast(pa.large_binary()).view(pa.large_string()))
                row, start = np.divmod(np.arange(block.num_rows * (REACH + 1)), REACH + 1)
                inside = (start <= block.column("left").to_numpy()[row]) & (offsets[row] + start + LENGTH <= offsets[row + 1])
                row, start = row[inside], start[inside]
                begin = offsets[row] + start
                left, anchor = block.column("left").to_numpy()[row], block.column("anchor").to_numpy().view(np.uint64)[row]
                string = RunHashes(data)(begin, begin + LENGTH) ^ mix(anchor + (left - start).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [block.column("text_key").take(pa.array(row)),
                     long_array(block.column("place").to_numpy()[row] - left + start), long_array(string.view(np.int64))],
                    ["text_key", "start", "string"])

    return around.mapInArrow(spell, "text_key long, start long, string long")


def repeated_ranges(texts: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``text_key, start, end`` of ranges whose every byte a repeated string covers; ranges overlap.

    No anchor gathers its rows in one task: they are counted before they are
    shuffled, and the stored counts are joined back.  An anchor with more than
    ``together`` different surroundings has its strings counted one by one instead.
    """
    found = stored(anchor_table(texts), "anchors")
    often = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    again = stored(found.join(often, "anchor"), "repeated-places")
    kinds = stored(again.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "doc_id", "place")).alias("copy")), "surroundings")
    whole = again.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "text_key", F.greatest(F.col("place") - REACH, F.lit(0)).alias("start"), (F.col("place") + LENGTH).alias("end"))

    differing = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n_kinds")).where("n_kinds > 1"), "differing-anchors")
    wanted = kinds.join(differing, "anchor").select("anchor", "copy.*", "n_kinds")

    def compare(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= TOGETHER:
                table = pa.Table.from_batches(held)
                last = table["anchor"][-1]
                whole_groups = pc.index(table["anchor"], last).as_py()
                if whole_groups:
                    yield shared_strings(table.slice(0, whole_groups))
                held, rows = table.slice(whole_groups).to_batches(), table.num_rows - whole_groups
        if rows:
            yield shared_strings(pa.Table.from_batches(held))

    few = surroundings(texts, wanted.where(F.col("n_kinds") <= together))
    edges = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "text_key long, start long, end long")
    ranges = whole.unionByName(stored(edges, "shared-edges"))
    if differing.where(F.col("n_kinds") > together).isEmpty():
        return ranges

    many = stored(surroundings(texts, wanted.where(F.col("n_kinds") > together)), "frequent-surroundings")
    strings = string_hashes(many)
    met = stored(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    return ranges.unionByName(strings.join(met, "string").select(
        "text_key", "start", (F.col("start") + LENGTH).alias("end")))


def remove_ranges(texts: DataFrame, ranges: DataFrame, with_text: bool = False) -> DataFrame:
    """Cut ``ranges`` out of the texts and describe what is left; one row per document.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, and ``kept`` (binary, as
    cuts may split characters) on request.
    """
    def cut(batches):
        for block in text_blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            lists, n = block.column("ranges"), block.num_rows
            size = np.diff(offsets)
            row = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
            start, end = (lists.flatten().field(c).to_numpy() for c in ("start", "end"))
            change = np.bincount(offsets[row] + start, minlength=len(data) + 1) - np.bincount(
                offsets[row] + np.minimum(end, size[row]), minlength=len(data) + 1)
            removed = np.cumsum(change)[:-1] > 0
            begins, ends, of = runs(removed, offsets)
            gone = np.bincount(of, ends - begins, n).astype(np.int64)
            kept = data[~removed].tobytes()
            bounds = np.append(0, np.cumsum(size - gone)).tolist()
            left = [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [block.column("doc_id"), long_array(size), long_array(gone),
                       long_array(np.bincount(of, minlength=n)),
                       pa.array([hashlib.sha256(t).hexdigest() for t in left], pa.string())]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(left, pa.binary())] * with_text,
                                             names + ["kept"] * with_text)

    # Copies of a text name the same ranges; they are merged before they are gathered.
    merged = ranges.groupBy("text_key", "start").agg(F.max("end").alias("end"))
    lists = stored(merged.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")
    empty = F.array().cast("array<struct<start: long, end: long>>")
    joined = texts.join(lists, "text_key", "left").select("doc_id", "text", F.coalesce("ranges", empty).alias("ranges"))
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept binary" * with_text)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte string from ``documents``.  A null text is empty."""
    texts = _texts(read_table(spark, data_dir, "documents"))
    return remove_ranges(texts, repeated_ranges(texts))
