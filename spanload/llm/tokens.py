"""Token ids of whole texts by a vocabulary file, as the tokenizers library gives them.

A tokenizer never merges across white space, so a text's ids are those of its words
in a row. Words repeat, and looking one up costs a fraction of encoding it: the
encoders below remember the ids of words they have met (a bounded number) and leave
every text whose white space could be read in more than one way to the library.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Callable

#: The words whose ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000

#: Control characters that only some libraries take for white space.
UNSURE_BLANKS = "\x1c\x1d\x1e\x1f\x85"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: its own
    Latin-1 letter if that is visible, else the next free one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Words(dict):
    """The ids of each word met so far."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class Encoder:
    """Encodes whole texts; strings that look like special tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.drops_blanks = not self.whole(" ")
        self.newline = self.whole("\n")
        self.words = Words(self._word)
        self.spaced_words = self.words if self.drops_blanks else Words(self._spaced_word)

    def whole(self, text: str) -> bytes:
        """The ids by the library alone."""
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str, before: str) -> bytes | None:
        """The ids of a word of Latin letters, which the model can take as it is."""
        if self.drops_blanks:
            word = word.lower()
        if not word.isalpha() or max(word) >= "ɐ":
            return None
        letters = before + word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return as_bytes([t.id for t in self.model.tokenize(letters)])

    def _word(self, word: str) -> bytes:
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self.words[word[:-1]] + self.words[word[-1]]
        return self._letters(word, "") or self.whole(word)

    def _spaced_word(self, word: str) -> bytes:
        """The ids of a word with the blank before it; what follows a line break has none."""
        if "\n" in word:
            first, *lines = word.split("\n")
            return self.spaced_words[first] + b"".join(self.newline + self.words[x] for x in lines)
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self.spaced_words[word[:-1]] + self.words[word[-1]]
        return self._letters(word, BYTE_LETTERS[32]) or self.whole(" " + word)

    def __call__(self, text: str | None) -> bytes:
        """The ids of the whole text; none for an empty text or a null."""
        if not text:
            return b""
        if self.drops_blanks:
            if any(c in text for c in UNSURE_BLANKS):
                return self.whole(text)
            return b"".join(map(self.words.__getitem__, text.split()))
        if len(" ".join(text.split())) < len(text):  # white space beside white space, or at an end
            return self.whole(text)
        first, *rest = text.split(" ")
        lines = first.split("\n")
        return self.newline.join(map(self.words.__getitem__, lines)) + b"".join(map(self.spaced_words.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for the later tasks of a Python worker."""
    return Encoder(path)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
