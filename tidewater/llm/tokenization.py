"""Token ids of many texts, encoding each different word once.

The tokenizers library cuts a text at white space before it merges, so the ids of a text
are the ids of its words in order. Words repeat far more than texts do, which makes a
word memory several times faster than encoding whole texts, with the same ids.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

MEMORY = 800_000
#: A full stop or comma that closes a group of marks, which is encoded as one.
_MARKS = re.compile(r"[.,](?<=(?:[^\w\s]|_)[.,])")
#: Latin, Greek and Cyrillic letters come before this one; every version of Unicode knows them.
_LETTERS_END = "\u0530"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    _open: dict[str, WordEncoder] = {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this process for ``path``, with the words it has met."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Whether a word's ids differ with the space before it.
        self.spaced = self._whole(["a b"]) != [self._whole(["a"])[0] + self._whole(["b"])[0]]
        #: The character that stands for each byte of a letter, and of the space before a word.
        letters = (" " if self.spaced else "") + "".join(c for c in map(chr, range(ord(_LETTERS_END))) if c.isalpha())
        spelled = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letters))
        self.spelling = dict(zip(letters.encode(), spelled))
        self.known = {"": b""}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _pieces(self, text: str) -> list[str] | None:
        """The text cut at white space and before single full stops and commas, or None
        where a cut could change its ids."""
        if "\0" in text or any(t in text for t in self.special):
            return None
        if self.spaced and len(text.split()) != text.count(" ") + text.count("\n") + 1:
            return None  # white space in runs, at an end, or of another kind
        marks = not _MARKS.search(text)
        if self.spaced:
            if marks:
                text = text.replace(", ", "\0, ").replace(". ", "\0. ").replace(".\n", "\0.\n")
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        if "Σ" not in text:  # whose lower case depends on its place in the word
            text = text.lower()
        text = text.replace("\n", " ")
        if marks:
            text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words of common letters by the merges alone, others as texts."""
        words, others = [], []
        for w in pieces:
            plain = w.removeprefix(" ").isalpha() and (w.isascii() or max(w) < _LETTERS_END)
            (words if plain else others).append(w)
        parts = self._spelled(words)
        if parts is None:
            words, others = [], pieces
        else:
            merge, code = self.tokenizer.model.tokenize, "H" if self.dtype.itemsize == 2 else "I"
            for word, part in zip(words, parts):
                self.known[word] = array(code, [t.id for t in merge(part)]).tobytes()
        self.known.update(zip(others, self._whole(others)))

    def _spelled(self, words: list[str]) -> list[str] | None:
        """Words as the merges take them, with a character for each byte, or None where
        normalisation has cut one."""
        if not words:
            return []
        text = "\n".join(words)
        if self.tokenizer.normalizer:
            text = "\n".join(self.tokenizer.normalizer.normalize_str(text).split())
            if text.count("\n") != len(words) - 1 or not text.replace("\n", "").isalpha():
                return None
        return text.encode().decode("latin-1").translate(self.spelling).split("\n")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``; NULL is empty."""
        if len(self.known) > MEMORY:
            self.known = {"": b""}
        cut = [self._pieces(t or "") for t in texts]
        self._learn(list(set().union(*filter(None, cut)).difference(self.known)))
        ids = self.known.__getitem__
        return [self._whole([t or ""])[0] if p is None else b"".join(map(ids, p)) for t, p in zip(texts, cut)]
