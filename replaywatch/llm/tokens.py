"""Token ids of whole texts, with a cache of words.

The tokenizers used here drop white space and never join characters across it,
so a text's ids are those of its space-separated words in a row. Inside a word
they keep runs of letters, single digits and runs of other marks apart and give
the bytes of each to a byte-level model. For ASCII and accented Latin letters
this is done here, which costs a fraction of the tokenizer's own preparation;
it gets every other word whole.

A corpus repeats its words; each is tokenized once per worker and looked up
afterwards. Once the cache is full it keeps the words it has, which are the
common ones.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

CACHED_WORDS = 400_000

# An apostrophe can belong to the letters around it.
_PLAIN = re.compile("[!-&(-~à-öø-ÿ]+")
_PIECES = re.compile("[a-zà-öø-ÿ]+|[0-9]|[^a-z0-9à-öø-ÿ]+")
# The model's characters for the bytes of accented letters; those of ASCII stand for themselves.
_CHARACTERS = {byte: 256 + 33 + byte - 127 for byte in range(127, 161)} | {173: 256 + 67}


class _WordIds(dict[bytes, bytes]):
    """Ids of words as little-endian unsigned 32-bit bytes; those not yet there are found on access."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model

    def _piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_CHARACTERS)
        ids = [token.id for token in self._model.tokenize(text)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode().lower()
        if _PLAIN.fullmatch(text) and "<|" not in text:
            pieces = _PIECES.findall(text)
            ids = self._piece(text) if len(pieces) == 1 else b"".join([self[piece.encode()] for piece in pieces])
        else:
            found = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit bytes, for a tokenizer that ignores case."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._ids = _WordIds(path)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, without special tokens; null is empty."""
        for text in texts:
            yield b"".join(map(self._ids.__getitem__, (text or "").encode().lower().split()))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, and one cache, per worker and file."""
    return WordTokenizer(path)
