"""Token ids of whole texts by a byte-level BPE vocabulary file.

Most words of a corpus repeat, so each worker merges a word once and keeps its
ids; a text's ids are then looked up word by word.  The result equals encoding
the text with the ``tokenizers`` library without special tokens added.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable
from functools import cached_property

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
# White space of the Unicode standard below U+0250.
_SPACE = "\t-\r \x85\xa0"
_LAST_FAST = 0x24F


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letters(kind: str) -> str:
    """A regular-expression class body: characters of a general category."""
    return "".join(re.escape(chr(i)) for i in range(_LAST_FAST + 1) if unicodedata.category(chr(i))[0] == kind)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, the others follow U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


class WordIds(dict):
    """word -> its ids as little-endian unsigned 32-bit bytes, merged when
    first asked for.  At ``limit`` words all are set aside; those asked for again
    come back, and the rest go the next time.  This bounds memory and keeps the
    words that recur."""

    def __init__(self, model, limit: int = 100_000):
        super().__init__()
        self.model, self.limit, self.chars = model, limit, byte_characters()
        self.aside: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        mapped = "".join(map(self.chars.__getitem__, word.encode()))
        return np.array([t.id for t in self.model.tokenize(mapped)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.aside = dict(self)
            self.clear()
        self[word] = ids = self.aside.get(word) or self.merge(word)
        return ids


class TextEncoder:
    """Encodes and decodes whole texts with one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordIds(self.tokenizer.model)
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = {k: np.array([v], "<u4").tobytes() for k, v in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split if added else None
        letters, digits = _letters("L"), _letters("N")
        self.fast = re.compile(
            rf"'(?:[stmd]|re|ve|ll)| ?(?:[{letters}]+|[{digits}]+|[^{_SPACE}{letters}{digits}]+)"
            rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
        ).findall
        self.slow_char = re.compile(f"[^\x00-{chr(_LAST_FAST)}]").search

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; only decoding needs them."""
        back = {c: b for b, c in enumerate(byte_characters())}
        size = self.tokenizer.get_vocab_size()
        return [bytes(back[c] for c in self.tokenizer.id_to_token(i)) for i in range(size)]

    def split(self, text: str) -> list[str]:
        """The words that are merged on their own.  Texts with characters
        outside Latin are split by the tokenizer's own splitter."""
        if self.slow_char(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.fast(text)

    def parts(self, text: str | None) -> Iterable[tuple[bytes | None, list[str]]]:
        """(ids of a special token, words) in order; one of the two is empty."""
        if not text:
            return
        if self.split_added is None or not any(map(text.__contains__, self.added)):
            yield None, self.split(text)
            return
        for i, part in enumerate(self.split_added(text)):
            if i % 2:
                yield self.added[part], []
            elif part:
                yield None, self.split(part)

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids; none for a null or empty text."""
        return np.frombuffer(
            b"".join(special or b"".join(map(self.words.__getitem__, words)) for special, words in self.parts(text)), "<u4"
        )

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
