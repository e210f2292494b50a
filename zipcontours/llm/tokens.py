"""Token ids of whole texts, by the vocabulary of a public tokenizer.

A text's ids are kept as one binary value: unsigned 32-bit little-endian numbers, which numpy
reads without copying and whose checksum the JVM computes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words kept per task process. Frequent words come early and stay; the rest is encoded on sight.
CACHED_WORDS = 1 << 18

#: Control characters that str.split() takes for white space and tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS = re.compile(r"[\S\x1c-\x1f]+")
#: A word with the space before it, or white space that no word takes.
SPACED_WORDS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]")
#: Latin letters, and what follows from ASCII punctuation or a digit on: tokenizers cut there.
LETTERS_FIRST = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~].*)?", re.DOTALL)
#: Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}
BYTE_SPACE = chr(BYTE_CHARS[0x20])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Remembered(dict):
    """A mapping that makes missing values and keeps the first ``CACHED_WORDS`` of them."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < CACHED_WORDS:
            self[key] = value
        return value


class Encoder:
    """Encodes texts word by word and remembers frequent words, which is several times faster
    than encoding whole texts and gives the same ids.

    Words may be encoded alone if the tokenizer never joins characters across white space. That
    is tried on a probe text when the encoder is made; if it fails, texts are encoded whole.
    Texts in which a special token is written out are encoded whole, as the tokenizer gives it its own id.
    """

    PROBE = ["Probing", "thedeaor", "x", "Zu", "WORDS", "éêlÀ"]

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.plain = not self.normalizer or self.normalizer.normalize_str(ascii_lowercase) == ascii_lowercase
        p = self.PROBE
        whole = self._encode(" ".join(p))
        bare = whole == b"".join(map(self._encode, p))
        self.spaced = not bare and whole == b"".join(map(self._encode, [p[0], *(f" {w}" for w in p[1:])]))
        self.by_word = bare or self.spaced
        self.direct = all(self._encode(w) == self._letters(w) for w in [*p, *(f" {w}" for w in p if self.spaced)])
        self.caseless = self._encode("PROBE") == self._encode("probe")
        self.letters, self.rests = _Remembered(self._letters), _Remembered(self._encode)
        self.words = _Remembered(self._word)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of Latin letters, perhaps after a space: one word to the model, whatever follows."""
        if self.plain and word.isascii() and word.islower():  # most words: normalising them changes nothing
            symbols = word.replace(" ", BYTE_SPACE)
        else:
            text = self.normalizer.normalize_str(word) if self.normalizer else word
            symbols = text.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _word(self, word: str) -> bytes:
        if self.direct and (cut := LETTERS_FIRST.fullmatch(word)):
            return self.letters[cut[1]] + self.rests[cut[2]] if cut[2] else self._letters(word)
        return self._encode(word)

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(token in text for token in self.special):
            return self._encode(text)
        if self.caseless and text.isascii():
            text = text.lower()
        if self.spaced:
            words = SPACED_WORDS.findall(text)
        else:
            words = WORDS.findall(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def text_encoder(tokenizer: str, end_id: int | None = None) -> Callable[[str | None], bytes]:
    """A function from a whole text (None: empty) to its ids, followed by ``end_id`` if given.

    ``tokenizer`` is the path of a tokenizer file in JSON. It is read once, here, and sent to the
    executors with the function, so they need no copy of the file.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    end = b"" if end_id is None else array("I", [end_id]).tobytes()
    found: list[Encoder] = []

    def encoded(text: str | None) -> bytes:
        if not found:  # once a task: finding it compares whole specifications
            found.append(_encoder(spec))
        return found[0](text or "") + end

    return encoded


def token_ids(text: Column, tokenizer: str, end_id: int | None = None) -> Column:
    """The ids of each whole text by :func:`text_encoder`, as binary."""
    encoded = text_encoder(tokenizer, end_id)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((encoded(t.as_py()) for t in texts), pa.binary())

    return encode(text)
