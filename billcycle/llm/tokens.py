"""Token ids of many texts, as packed little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_WORDS_KEPT = 500_000
#: How byte-level tokenizers cut text before they look at bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from here on may be letters in one version of Unicode and not in another.
_SETTLED = "\u0250"


def _bytes_by_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible
    ones stand for themselves, and the others follow from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


_BYTE_OF = _bytes_by_sign()


class ByteTokenizer:
    """A byte-level BPE tokenizer that remembers the ids of words it has met.

    Such a tokenizer starts a new piece at every single space between two
    other characters. So a text may be cut there, and the ids of its words
    put end to end are the ids of the text. Texts with other white space at a
    cut, or with the separator token's own string, are encoded whole.

    Words that are new are mostly Latin. A second implementation, with the
    same vocabulary, gives the same ids for those in a fifth of the time.
    """

    def __init__(self, path: str, separator: str = "<|endoftext|>") -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._separator = separator
        self._separator_id = self._tokenizer.token_to_id(separator)
        self._known: dict[str, bytes | None] = {}
        if self._separator_id is None:
            return
        ranks = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in self._tokenizer.get_vocab().items() if t != separator}
        self._latin = tiktoken.Encoding(path, pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={separator: self._separator_id})

    def forget(self) -> None:
        """Give back the memory of the words met so far."""
        self._known.clear()

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Ids of each word with a space before it; None for words that can't stand alone."""
        if len(self._known) + len(words) > _WORDS_KEPT:
            self._known.clear()
        odd = {w for w in words if not w or w[0].isspace() or w[-1].isspace() or self._separator in w}
        self._known.update(dict.fromkeys(odd))
        plain = sorted(words - odd, key=lambda w: max(w) >= _SETTLED)
        latin = sum(max(w) < _SETTLED for w in plain)
        self._known.update((w, self._whole(f" {w}")) for w in plain[latin:])
        for i in range(0, latin, 2000):
            part = plain[i : min(i + 2000, latin)]
            text = "".join(f" {w}{self._separator}" for w in part)
            ids = self._latin.encode_to_numpy(text, allowed_special="all").astype("<u4")
            ends = np.flatnonzero(ids == self._separator_id)
            data, begin = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self._known[word] = data[4 * begin : 4 * end]
                begin = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens."""
        if self._separator_id is None:
            return [self._whole(t) for t in texts]
        cut = [t.split(" ") for t in texts]
        new = {w for words in cut for w in words[1:]} - self._known.keys()
        if new:
            self._learn(new if len(self._known) + len(new) <= _WORDS_KEPT else {w for words in cut for w in words[1:]})
        out = []
        for text, words in zip(texts, cut, strict=True):
            first = words[0]
            if self._separator in text or (len(words) > 1 and (not first or first[-1].isspace())):
                out.append(self._whole(text))
                continue
            try:
                rest = b"".join(map(self._known.__getitem__, words[1:]))
            except (KeyError, TypeError):  # a word that can't stand alone, or one forgotten meanwhile
                out.append(self._whole(text))
            else:
                out.append((self._whole(first) if first else b"") + rest)
        return out


_LOADED: dict[str, ByteTokenizer] = {}


def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = ByteTokenizer(path)
    return _LOADED[path]
