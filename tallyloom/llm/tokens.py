"""Byte-level BPE ids of many texts, each distinct word encoded once.

Byte-level BPE never merges across the start of a word (with the space before
it), so a text's ids are its words' ids one after another.  Words repeat far
more often than texts do: each task encodes a word when it first meets it and
looks it up from then on.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Unicode's White_Space characters, which the tokenizer's split pattern calls \s.
_SPACE = "\t-\r \x85\xa0  -     　"
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
# Words remembered by a task: about 80 MB.
MAX_WORDS = 400_000
# Longer runs without white space, and windows of more bytes, are looked into each time.
_LONG = 200
# Marks that the tokenizer always splits from the letters before them.
_MARKS = (".", ",", ";", ":", "!", "?")


def _byte_letters() -> list[str]:
    """The letter that byte-level BPE vocabularies write for each byte: printable bytes stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Memo(dict):
    """Remembers ``find(key)`` for about the last ``size`` keys asked for.

    Entries are held in two generations; one that is asked for moves to the
    younger, and the older is forgotten when the younger is full.
    """

    def __init__(self, size: int):
        super().__init__()
        self.half, self.older = size // 2, {}

    def find(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        found = self.older.pop(key, None)
        if found is None:
            found = self.find(key)
        if len(key) <= _LONG:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class TextEncoder(Memo):
    """Maps words to their ids as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE
    without a prefix space.  The string of a special token is that token, as
    the library reads it, unless ``plain``: then it is ordinary text.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(max_words)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added if not (plain and t.special)]
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(_byte_letters()))

    def find(self, word: str) -> bytes:
        bare = word[1:] if word[0] == " " else word
        if bare.isalpha():  # one piece for the merges, so the tokenizer's split can be skipped
            merged = self.merge(word.encode().decode("latin-1").translate(self.letters))
            ids = b"".join([t.id.to_bytes(4, "little") for t in merged])
        elif bare[-1:] in _MARKS and bare[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of the whole text."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _WORDS(text)))

    def encode(self, text: str | None, end_id: int) -> bytes:
        """Ids of the whole text (NULL: none), then ``end_id``."""
        return self.ids(text or "") + end_id.to_bytes(4, "little")


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, plain: bool = False, max_words: int = MAX_WORDS) -> TextEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return TextEncoder(tokenizer_file, plain, max_words)
