"""Encoding whole texts with a public tokenizer, word by word.

The tokenizer never joins characters across white space, so a text's ids
are the ids of its words in order. Words repeat a lot, hence each Python
worker keeps the ids of the words it has met. A new word made of Latin
letters and punctuation goes straight to the tokenizer's merge step, any
other through all of its steps.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
ID_BYTES = 4

#: Words kept by one worker before it starts afresh; about 100 MB.
_KEPT_WORDS = 400_000
#: str.split() also cuts at these control characters; the tokenizer does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then ASCII punctuation without the apostrophe, which can start a token of its own.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-^`{{-~]*)")

_encoders: dict[str, WordEncoder] = {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Texts to token ids, packed as unsigned little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}
        letters = (chr(c) for c in range(256) if _PLAIN.fullmatch(chr(c)))
        self._spelling = str.maketrans({c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        words = [w for w in _SPACE.split(text) if w] if _NOT_SPACE.search(text) else text.split()
        known = self._known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > _KEPT_WORDS:
            known.clear()
            self._parts = {"": b""}
        for word in {w for w in words if w not in known}:
            plain = _PLAIN.fullmatch(word)
            known[word] = self._run(plain[1].lower()) + self._run(plain[2]) if plain else self._whole(word)
        return b"".join(map(known.__getitem__, words))

    def _run(self, run: str) -> bytes:
        """Ids of one run of small letters or of punctuation."""
        if run not in self._parts:
            tokens = self._tokenizer.model.tokenize(run.translate(self._spelling))
            self._parts[run] = _packed([t.id for t in tokens])
        return self._parts[run]

    def _whole(self, word: str) -> bytes:
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)


def encoder(folder: str | None = None, vocabulary: str = VOCABULARY) -> WordEncoder:
    """This process's encoder for a vocabulary file; ``folder`` defaults to
    the environment variable TOKENIZER_DIR."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
