"""Whole-text encoding with a ``tokenizers`` file, remembering the ids of words seen before."""

from __future__ import annotations

import gc
import os
import re
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Spark runs one task per core already
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# a blank between two characters that are no white space always separates two pre-tokens
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_CACHE_WORDS = 3 << 18
_CAREFUL = b"\0"


class CachedTokenizer:
    """Gives the ids that the library gives for a whole text, encoding each different word once.

    Byte-pair merges never cross pre-tokens, so a text may be cut at blanks between words.  Where
    a blank stands beside other white space the pre-tokens depend on the whole run; such texts are
    cut only at single blanks.
    """

    def __init__(self, path: str, cache_words: int = _CACHE_WORDS) -> None:
        self.tokenizer, self.cache_words = Tokenizer.from_file(path), cache_words
        self.keeps_blanks = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.keeps_breaks = bool(self.tokenizer.encode("\n", add_special_tokens=False).ids)
        self.folds_case = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words of the last round; those met again return
        vocabulary = self.tokenizer.get_vocab()
        self.edges = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin or end a word
        self.edges[[i for token, i in vocabulary.items() if (token[:1] == "\u0120" if self.keeps_blanks else token.endswith("</w>"))]] = True

    @classmethod
    @lru_cache(maxsize=4)
    def load(cls, path: str, cache_words: int = _CACHE_WORDS) -> CachedTokenizer:
        """One instance per file and Python process."""
        return cls(path, cache_words)

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words.

        Letters make one pre-token and the signs behind them another, so those are learned apart.
        """
        if len(self.words) > self.cache_words:
            self.older, self.words = self.words, {}
        known, older, letters, others, joined = self.words, self.older, set(), [], []
        for word in words:
            if word in older:
                known[word] = older[word]
                continue
            core = word.rstrip(string.punctuation)
            if not (core[1:] if self.keeps_blanks and core[:1] == " " else core).isalpha() or self.keeps_blanks and core[0] != " ":
                others.append(word)
                continue
            signs = word[len(core):]
            if self.folds_case and "\u03a3" not in core:  # the lower case of a capital sigma depends on its place
                core = core.lower()
            if core not in known:
                letters.add(core)
            if core + signs != word or signs:
                joined.append((word, core, signs))
        others += {signs for _, _, signs in joined if signs not in known}
        known.update(zip(letters, self._encode_letters(list(letters))))
        known.update(zip(others, self._encode(others)))
        known.update([(word, known[core] + known[signs]) for word, core, signs in joined])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode words of letters as one text, which is faster, and cut its ids at the words' edges."""
        ids = self._encode([("" if self.keeps_blanks else " ").join(words)])[0]
        edges = np.flatnonzero(self.edges[np.frombuffer(ids, "<u4")]) * 4
        if len(edges) != len(words):
            return self._encode(words)
        starts = edges if self.keeps_blanks else np.concatenate(([0], edges[:-1] + 4))
        return [ids[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]

    def _alone(self, word: str | bytes) -> bool:
        """Whether the word has the same ids in any text; white space before a blank depends on what follows."""
        return word is not _CAREFUL and not (self.keeps_blanks and word[-1:].isspace())

    def _careful(self, text: str) -> bytes:
        first, *rest = _BETWEEN_WORDS.split(text)
        parts = [first, *(" " + w for w in rest)]
        return b"".join(self._encode(parts))

    def encode_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        collects = gc.isenabled()
        gc.disable()  # nothing here makes cycles, and the collector would walk through millions of words
        try:
            return self._encode_texts(texts)
        finally:
            if collects:
                gc.enable()

    def _encode_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        if self.keeps_blanks:
            cut = [t.replace(" ", "\0 ").split("\0") if "\0" not in t else [_CAREFUL] for t in texts]
        else:
            cut = [(t if self.keeps_breaks else t.replace("\n", " ")).split(" ") for t in texts]
        known = self.words.get
        found = [list(map(known, words)) for words in cut]
        new = {w for words, ids in zip(cut, found) for w, i in zip(words, ids) if i is None and self._alone(w)}
        if new:
            self._learn(new)
            known = self.words.get
        out = []
        for text, words, ids in zip(texts, cut, found):
            try:
                out.append(b"".join([known(w) if i is None else i for w, i in zip(words, ids)]))
            except TypeError:  # a word without ids of its own
                out.append(self._careful(text))
        return out
