"""Tokenization of whole batches with a trained vocabulary from the tokenizers library.

The vocabulary splits at white space before anything else, so the ids of a
text are the ids of its words in turn.  Words repeat far more than texts do:
each worker keeps a table of the words it has met, looks a batch up in it with
numpy, and asks the library only for new words.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from . import words as W
from .word_table import WordTable

SLOTS = 1 << 21
POOL = 12 << 20

# Letters, digits and signs below U+0250 whose lower-casing and composition need no context.
_PLAIN = re.compile("[\x21-\x7e¡-±´-¸º»¿-ɏ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# The vocabulary writes bytes as printable characters: those that are none by themselves move above U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Encodes texts word by word, with ids equal to `Tokenizer.encode(text, add_special_tokens=False)`.

    The word table and its pool of ids have fixed sizes, so memory does not
    grow with the corpus.  Words are told apart by a 64-bit hash."""

    _shared: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str, slots: int = SLOTS, pool: int = POOL):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(map(re.escape, sorted(
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()))) or r"(?!)")
        self.table = WordTable(slots)
        self.at = np.zeros(slots, np.int32)
        self.size = np.zeros(slots, np.int32)
        self.pool = np.zeros(pool, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.used = 0

    @classmethod
    def shared(cls, path: str) -> "WordEncoder":
        """One encoder per worker process and vocabulary."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def word_ids(self, word: str) -> list[int]:
        if _PLAIN.fullmatch(word) and not self.special.search(word):
            word = unicodedata.normalize("NFC", word).lower()
            if _PLAIN.fullmatch(word):
                return [t.id for piece in _PIECES.findall(word) for t in self.tokenizer.model.tokenize(
                    piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_NAMES))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: W.Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, each closed by `end_id`, and the bounds of each text's ids."""
        w = W.words(texts)
        slot, miss = self.table.find(w.key)
        at, size = self.at[slot], self.size[slot]
        pool, extra = self.pool, None
        if len(miss):
            new, first, back = np.unique(w.key[miss], return_index=True, return_inverse=True)
            first = miss[first]
            found = [self.word_ids(texts.data[s:e].tobytes().decode("utf-8", "replace"))
                     for s, e in zip(w.start[first].tolist(), w.end[first].tolist())]
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            flat = np.fromiter((i for ids in found for i in ids), self.pool.dtype, int(sizes.sum()))
            if self.used + len(flat) > len(self.pool):
                # Full: this slice reads the old pool and its own new words, the next one starts afresh.
                pool, extra = np.concatenate((self.pool[:self.used], flat)), self.used
                self.table.clear()
                self.used = 0
                starts = (extra + np.cumsum(sizes) - sizes).astype(np.int32)
            else:
                self.pool[self.used:self.used + len(flat)] = flat
                starts = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
                self.used += len(flat)
                place, which = self.table.add(new)
                self.at[place], self.size[place] = starts[which], sizes[which]
            at[miss], size[miss] = starts[back], sizes[back]
        ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        counts = ends[w.bounds]
        ids = pool[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])]
        bounds = counts + np.arange(len(counts))
        out = np.full(len(ids) + texts.count, end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[bounds[1:] - 1] = False
        out[keep] = ids
        return out, bounds
