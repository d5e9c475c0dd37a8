"""Whole-text token ids from a saved tokenizer, with a cache of encoded words.

Tokenizers that drop white space encode every word on its own, so a word met
before needs no second encoding.  :class:`TextEncoder` finds out by encoding a
probe both ways; tokenizers that look across words get whole texts instead.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cinerank.llm.textblocks import ASCII_LOWER, RunHashes, gather_runs, text_bytes

CACHE_WORDS = 400_000
_PROBE = "It's  one Test,\nisn't it? ÉTÉ über%%% 1234 (x.y) naïve\tend."

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b",.!?;:%&#$*()")] = True
_BREAK = np.zeros(256, bool)
_BREAK[[10, 32]] = True


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def encoder(path: str) -> "TextEncoder":
    """One encoder per worker process and vocabulary, so tasks share its cache."""
    return TextEncoder(path)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts at blanks and line feeds, and between a letter and a symbol after it.

    No pattern of a word tokenizer joins a letter to a following symbol, so the
    cuts leave ids as they are and make far fewer different pieces.
    """
    n = len(data)
    inside = ~_BREAK[data]
    letter = _LETTER[data]
    latin = np.zeros(n, bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | ((letter | latin)[:-1] & _SYMBOL[data[1:]])
    edges = offsets[1:-1]
    edges = edges[edges < n]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(~inside), n)
    ends = stops[np.searchsorted(stops, starts)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(ends, offsets[rows + 1])
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return starts, ends, rows


class TextEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in (*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100))]
        self._letters = frozenset(letters)
        self._levelled = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}
        self._clear()
        self._direct = False
        whole = self._whole([_PROBE])[0]
        self.word_wise = np.array_equal(self._by_word(*text_bytes(pa.array([_PROBE])))[0], whole)
        self._direct = True
        self._clear()
        self._direct = np.array_equal(self._by_word(*text_bytes(pa.array([_PROBE])))[0], whole)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._at = np.zeros(0, np.int64)
        self._len = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(i) for i in ids], np.int64)
        flat = np.fromiter((x for i in ids for x in i), np.uint32, int(counts.sum()))
        return flat, counts

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single pieces; plain lower-case words go straight to the vocabulary's merges."""
        out: list = [None] * len(texts)
        rest = []
        for i, text in enumerate(texts):
            low = text.lower()
            if self._direct and self._letters.issuperset(low):
                out[i] = [t.id for t in self.tokenizer.model.tokenize(low.translate(self._levelled))]
            else:
                rest.append(i)
        encoded = self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        for i, e in zip(rest, encoded):
            out[i] = e.ids
        counts = np.array([len(i) for i in out], np.int64)
        return np.fromiter((x for i in out for x in i), np.uint32, int(counts.sum())), counts

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, rows = _pieces(data, offsets)
        hashes = RunHashes(ASCII_LOWER[data])(starts, ends)
        keys, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > CACHE_WORDS:
            self._clear()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            raw = data.tobytes()
            texts = [raw[s:e].decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            ids, counts = self._encode_words(texts)
            place = np.searchsorted(self._keys, keys[new])
            self._at = np.insert(self._at, place, len(self._pool) + np.cumsum(counts) - counts)
            self._len = np.insert(self._len, place, counts)
            self._pool = np.concatenate([self._pool, ids])
            self._keys = np.insert(self._keys, place, keys[new])
            at = np.searchsorted(self._keys, keys)
        entries = at[codes]
        lengths = self._len[entries]
        counts = np.bincount(rows, weights=lengths, minlength=len(offsets) - 1).astype(np.int64)
        return gather_runs(self._pool, self._at[entries], lengths), counts

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins (one more entry than texts).

        A null text is empty.  With ``end_id``, every text ends with that id.
        """
        if self.word_wise:
            ids, counts = self._by_word(*text_bytes(column))
        else:
            ids, counts = self._whole(column.fill_null("").to_pylist())
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
            counts = counts + 1
        return ids, np.concatenate([[0], np.cumsum(counts)])
