"""Benchmark decontamination: find passages of a benchmark in documents, small edits included.

Benchmark items are cut into overlapping windows.  Two strings within an edit
budget share many character q-grams on nearly the same diagonal (the q-gram
lemma), so a document's q-grams that occur in the benchmark are counted per
window and band of diagonals, bands overlap, and regions that reach the lemma's
count are verified by a banded alignment.  Items too short for that are found as
exact runs of whole words.  Letters' case, punctuation and white space do not
matter.

The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.textblocks import RunHashes, gather_runs, long_array, runs, text_blocks, text_bytes
from cinerank.sources.tables import read_table

GRAM = 10
WINDOW = 100
EDIT_SHARE = 0.05
BLOCK_BYTES = 4 << 20
MIN_LENGTH = 40

_PLAIN = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _PLAIN[_first:_last + 1] = np.arange(_first, _last + 1)
_PLAIN[65:91] = np.arange(97, 123)


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case texts with single blanks for all else: bytes, offsets, and their original places."""
    plain = _PLAIN[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = data[accented]
    plain[accented] = np.where((second < 0x9F) & (second != 0x97), second | 0x20, second)
    kept = plain != 32
    single = kept.copy()
    single[1:] |= kept[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    single[edges] = kept[edges]
    places = np.flatnonzero(single)
    return plain[places], np.searchsorted(places, offsets), places


class Benchmark:
    """Windows of benchmark items and the index of their q-grams."""

    def __init__(self, item_ids: list, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        data, offsets, _ = plain_bytes(data, offsets)
        starts, lengths, items, short = [], [], [], []
        for item, a, b in zip(item_ids, offsets[:-1].tolist(), offsets[1:].tolist()):
            if b > a and data[b - 1] == 32:
                b -= 1
            if b - a < MIN_LENGTH:
                if a < b and data[a] == 32:
                    a += 1
                if a < b:
                    short.append((a, b, item))
                continue
            for s in sorted({*range(a, b - WINDOW + 1, WINDOW // 2), max(a, b - WINDOW)}):
                starts.append(s)
                lengths.append(min(WINDOW, b - s))
                items.append(item)
        first, last, short_items = np.array(short, np.int64).reshape(-1, 3).T
        hashes = RunHashes(data)(first, last)
        order = np.argsort(hashes, kind="stable")
        self.short, self.short_lengths = hashes[order], np.unique(last - first)
        self.n_windows = len(items)
        self.items = np.array([*items, *short_items[order]], np.int64)
        self.lengths = np.array(lengths, np.int64)
        self.edits = np.maximum(1, (self.lengths * EDIT_SHARE).astype(np.int64))
        self.needed = self.lengths - GRAM + 1 - self.edits * GRAM
        starts = np.array(starts, np.int64)
        self.text = np.zeros((len(starts), WINDOW), np.uint8)
        for i, (s, n) in enumerate(zip(starts, self.lengths)):
            self.text[i, :n] = data[s:s + n]
        count = np.maximum(self.lengths - GRAM + 1, 0)
        window = np.repeat(np.arange(len(starts)), count)
        within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        at = starts[window] + within if len(window) else np.zeros(0, np.int64)
        grams = RunHashes(data)(at, at + GRAM)
        order = np.argsort(grams, kind="stable")
        self.grams, first = np.unique(grams[order], return_index=True)
        self.first = np.append(first, len(grams))
        self.window, self.within = window[order], within[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.grams >> np.uint64(42)).astype(np.int64)] = True

    def find(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Row, window number, edits and original byte range of every passage found."""
        return tuple(map(np.concatenate, zip(self._find_windows(column), *self._find_short(column))))

    def _find_short(self, column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Exact runs of whole words, one length at a time; short items are numbered after the windows."""
        data, offsets = text_bytes(column)
        if not len(self.short) or not len(data):
            return
        plain, bounds, places = plain_bytes(data, offsets)
        starts, ends, rows = runs(plain != 32, bounds)
        hashes, is_end = RunHashes(plain), np.zeros(len(plain) + 1, bool)
        is_end[ends] = True
        for length in self.short_lengths:
            fits = starts + length <= bounds[rows + 1]
            at, row = starts[fits], rows[fits]
            whole = is_end[at + length]
            at, row = at[whole], row[whole]
            found = hashes(at, at + length)
            first = np.searchsorted(self.short, found)
            count = np.searchsorted(self.short, found, "right") - first
            item = gather_runs(np.arange(len(self.short)), first, count)
            at, row = np.repeat(at, count), np.repeat(row, count)
            yield (row, item + self.n_windows, np.zeros(len(row), np.int64), places[at] - offsets[row],
                   places[at + length - 1] + 1 - offsets[row])

    def _find_windows(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """The same for every verified region of a window."""
        none = (np.zeros(0, np.int64),) * 5
        data, offsets = text_bytes(column)
        if not self.n_windows or not len(data):
            return none
        plain, bounds, places = plain_bytes(data, offsets)
        hashes = RunHashes(plain).windows(GRAM)
        hits = np.flatnonzero(self.seen[(hashes >> np.uint64(42)).astype(np.int64)])
        gram = np.searchsorted(self.grams, hashes[hits])
        gram[gram == len(self.grams)] = 0
        exact = self.grams[gram] == hashes[hits]
        hits, gram = hits[exact], gram[exact]
        reach = WINDOW + int(self.edits.max())
        near = np.searchsorted(hits, hits + reach) - np.searchsorted(hits, hits - reach)
        dense = near >= self.needed.min()
        hits, gram = hits[dense], gram[dense]
        rows = np.searchsorted(bounds, hits, "right") - 1

        count = self.first[gram + 1] - self.first[gram]
        window = gather_runs(self.window, self.first[gram], count)
        diagonal = np.repeat(hits, count) - gather_runs(self.within, self.first[gram], count)
        row = np.repeat(rows, count)
        half = int(self.edits.max()) + 1
        band = np.concatenate([diagonal // (2 * half) * 2, (diagonal + half) // (2 * half) * 2 - 1])
        if not len(band):
            return none
        band -= (lowest := band.min())
        span = int(band.max()) + 1
        region = (np.tile(row, 2) * len(self.items) + np.tile(window, 2)) * span + band
        region, shared = np.unique(region, return_counts=True)
        pair, band = np.divmod(region, span)
        row, window = np.divmod(pair, len(self.items))
        enough = shared >= self.needed[window]
        row, window, band = row[enough], window[enough], band[enough] + lowest
        if not len(row):
            return none
        edits, ends = self._align(plain, bounds, row, window, band * half - half, 4 * half)
        good = edits <= self.edits[window]
        row, window, edits, ends = row[good], window[good], edits[good], ends[good]
        first = np.maximum(ends - self.lengths[window], bounds[row])
        return row, window, edits, places[first] - offsets[row], places[ends - 1] + 1 - offsets[row]

    def _align(self, plain, bounds, row, window, base, width) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each window into text starting within ``width`` of ``base``, and where it ends."""
        column = np.arange(width + 1)
        cost = np.zeros((len(row), width + 1), np.int64)
        low, high = bounds[row][:, None], bounds[row + 1][:, None]
        best, ends = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for i in range(WINDOW):
            at = base[:, None] + i + column
            inside = (at >= low) & (at < high)
            letter = np.where(inside, plain[np.clip(at, 0, len(plain) - 1)], 0)
            step = cost + (letter != self.text[window, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - column, 1) + column
            done = self.lengths[window] == i + 1
            if done.any():
                last = cost[done].argmin(1)
                best[done] = cost[done, last]
                ends[done] = np.clip(base[done] + i + 1 + last, bounds[row[done]] + 1, bounds[row[done] + 1])
        return best, ends


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """Index ``item_id, text`` in blocks of about ``block_bytes``.

    Items without a text or an id are left out: there is nothing to find, or no item to name.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toPandas()
        rows = rows.dropna().sort_values(["item_id", "text"])
        yield Benchmark(rows["item_id"].tolist(), rows["text"].tolist())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_windows, edits, start, end`` per document and item found in it.

    ``start`` and ``end`` bound the found windows in bytes of the text, ``edits``
    is the worst window's.  Items of fewer than 40 letters and blanks
    are found only as exact whole words.  An empty benchmark finds nothing.
    """
    schema = "doc_id long, item_id long, n_windows long, edits long, start long, end long"
    found = None
    for index in benchmark_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            for block in text_blocks(batches):
                row, window, edits, start, end = index.find(block.column("text"))
                if not len(row):
                    continue
                pairs, code = np.unique(np.stack([row, index.items[window]]), axis=1, return_inverse=True)
                n, code = pairs.shape[1], code.ravel()
                windows = np.unique(np.stack([code, window]), axis=1)[0]
                worst, first, last = np.zeros(n, np.int64), np.full(n, 2**62), np.zeros(n, np.int64)
                np.maximum.at(worst, code, edits)
                np.minimum.at(first, code, start)
                np.maximum.at(last, code, end)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(pairs[0])), long_array(pairs[1]),
                     long_array(np.bincount(windows, minlength=n)), long_array(worst), long_array(first),
                     long_array(last)], ["doc_id", "item_id", "n_windows", "edits", "start", "end"])

        part = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return documents.sparkSession.createDataFrame([], schema) if found is None else found


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found, with all their columns."""
    for index in benchmark_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def keep(batches, shared=shared):
            for block in text_blocks(batches):
                clean = np.ones(block.num_rows, bool)
                clean[shared.value.find(block.column("text"))[0]] = False
                yield block.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in every text of ``documents``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
