"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordMemo(dict):
    """What a function gives for a word, remembered for the first ``limit`` short words.

    The frequent words of a corpus come early, so a full memo keeps them; a
    word that is not in it is computed each time.
    """

    def __init__(self, function, limit: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, word):
        value = self.function(word)
        if len(self) < self.limit and len(word) <= self.longest:
            self[word] = value
        return value


class JoinedSpace(ValueError):
    """A word starts with white space, so the text cannot be encoded word by word."""


class TextEncoder:
    """Encodes texts with a tokenizer file into little-endian unsigned 32-bit ids.

    For tokenizers that never join characters across the start of a space that
    follows a word: then the ids of a text are those of its words, each with the
    space before it.  White space after a space can be joined with it, so texts
    with such a run are encoded whole.  Where white space only parts words and has no
    ids, a line break parts them too.  Names of special tokens become those tokens.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spaced = WordMemo(self.encode_spaced)
        self.parted = WordMemo(self.encode_whole) if self.only_parts_words() else None

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def only_parts_words(self) -> bool:
        """Whether white space has no ids and does not change those of the words around it."""
        return not self.encode_whole(" \n ") and self.encode_whole("a\na") == self.encode_whole(" a  a ") == 2 * self.encode_whole("a")

    def encode_spaced(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise JoinedSpace
        return self.encode_whole(" " + word)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes, four for each id; none for a null text."""
        if not text:
            return b""
        if self.parted is not None:
            return b"".join(map(self.parted.__getitem__, text.replace("\n", " ").split(" ")))
        first, *words = text.split(" ")
        try:
            return self.encode_whole(first) + b"".join(map(self.spaced.__getitem__, words))
        except JoinedSpace:
            return self.encode_whole(text)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python process."""
    return TextEncoder(path)
