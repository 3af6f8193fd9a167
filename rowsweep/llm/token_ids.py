"""Token ids of whole columns of texts, with each distinct word encoded once.

The tokenizer of a vocabulary whose tokens never cross white space gives a text
the ids of its words, one after the other.  Words repeat far more often than
they are new, so a batch is split and numbered by Arrow, and the ids of all texts
are gathered at once.  The marks after a word are tokens of their own, so letters
and marks are remembered apart, and only those not seen before reach the tokenizer.
"""

from __future__ import annotations

import codecs
import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces of words that a worker remembers at most, about 50 MB; then it starts anew.
REMEMBERED_PIECES = 300_000
#: Texts that are encoded at once, whatever the size of Spark's batches.
PART_ROWS, PART_BYTES = 2000, 2 << 20
#: Latin letters that a normalised text has in lower case and otherwise as they are, and the marks of ASCII.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(32, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable or b == 32]
    return "".join(chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256))


def _gather(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``ids[first[0]:first[0] + sizes[0]]``, then the next stretch, and so on."""
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(first - before, sizes) + np.arange(sizes.sum())]


class WordTokenizer:
    """Ids of texts under a lower-casing vocabulary with word ends, as ``Tokenizer.encode`` gives them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.whole = Tokenizer.from_str(text)
        # The same merges without the steps that plain words pass unchanged.
        self.plain = Tokenizer.from_str(json.dumps(json.loads(text) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _stem_ids(self, stems: np.ndarray) -> np.ndarray:
        """Ids of words of letters; only a few thousand at once, as the tokenizer's own records take 50 times the room."""
        shown = codecs.charmap_decode(" ".join(stems).encode(), "strict", self.letters)[0]
        return np.array(self.plain.encode_batch_fast([shown], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, pieces: pa.Array) -> None:
        """Remember the ids of new pieces, which follow those known before."""
        letters = pc.match_substring_regex(pieces, f"^[{_LETTERS}]+$")
        stems = pieces.filter(letters).to_numpy(zero_copy_only=False)
        others = pieces.filter(pc.invert(letters)).to_pylist()
        ids = [np.zeros(0, np.uint32), *(self._stem_ids(stems[i : i + 5000]) for i in range(0, len(stems), 5000))]
        sizes = [np.diff(np.flatnonzero(self.ends_word[np.concatenate(ids)]), prepend=-1)]
        for i in range(0, len(others), 5000):
            found = [e.ids for e in self.whole.encode_batch_fast(others[i : i + 5000], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes.append(np.fromiter(map(len, found), np.int64))
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        # Those of letters were encoded first; back to the order of the pieces.
        place = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        self.ids = np.concatenate([self.ids, _gather(ids, (np.cumsum(sizes) - sizes)[place], sizes[place])])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes[place])])

    def _codes(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of these distinct pieces, new ones included."""
        names = pieces.to_numpy(zero_copy_only=False)
        known = np.fromiter(map(self.codes.get, names, repeat(-1)), np.int64, len(names))
        new = known < 0
        if len(self.codes) + new.sum() > max(REMEMBERED_PIECES, len(names)):
            self._forget()
            new[:] = True
        if new.any():
            known[new] = len(self.codes) + np.arange(new.sum())
            self._learn(pieces.filter(pa.array(new)))
            self.codes.update(zip(names[new], known[new].tolist()))
        return known

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)`` of distinct words: of their letters, then of the marks after them; an odd word is one piece."""
        plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
        heads = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, string.punctuation)), words)
        tails = pc.if_else(plain, pc.replace_substring_regex(words, f"^[{_LETTERS}]+", ""), "")
        pieces = pa.concat_arrays([heads, tails]).dictionary_encode()
        code = self._codes(pieces.dictionary)[pieces.indices.to_numpy(zero_copy_only=False)].reshape(2, -1).T
        first = self.starts[code]
        sizes = self.starts[code + 1] - first
        return _gather(self.ids, first.ravel(), sizes.ravel()), np.concatenate([[0], np.cumsum(sizes.sum(1))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i has ``ids[bounds[i]:bounds[i + 1]]``; a null text has none."""
        if texts.offset:  # pyarrow 23 lower-cases the wrong part of a slice
            texts = texts.take(pa.array(np.arange(len(texts))))
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Special tokens are written in lower case; a text with their first characters keeps its case.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        numbered = split.flatten().dictionary_encode()
        word_ids, starts = self._word_ids(numbered.dictionary)
        code = numbered.indices.to_numpy(zero_copy_only=False)
        first = starts[code]
        sizes = np.diff(starts)[code]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = split.offsets.to_numpy(zero_copy_only=False)
        return _gather(word_ids, first, sizes), ends[bounds - bounds[0]]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, kept by a worker from one task to the next.

    A task has one core, so the tokenizer starts no threads, each of which would
    hold memory of its own.  ``TOKENIZERS_PARALLELISM`` overrides that.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def document_ids(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, bounds)`` of texts, each followed by ``end_id``."""
    ids, bounds = word_tokenizer(path).encode(texts)
    after = bounds[1:] + np.arange(len(texts))
    whole = np.full(len(ids) + len(texts), end_id, np.uint32)
    inside = np.ones(len(whole), bool)
    inside[after] = False
    whole[inside] = ids
    return whole, np.concatenate([[0], after + 1])


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The two columns of each batch in parts of bounded size; a single text may exceed it."""
    for batch in batches:
        keys, texts = batch.columns
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, min(start + PART_ROWS, int(np.searchsorted(sizes, before + PART_BYTES, "right"))))
            yield keys[start:stop], texts[start:stop]
            start = stop
    pa.default_memory_pool().release_unused()  # an idle worker shall not hold what a task needed
