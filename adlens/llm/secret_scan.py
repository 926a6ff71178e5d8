"""Finding and masking credentials in texts.

Three patterns find secrets of known form. Strings without one are judged
by two Markov models of successive characters, one of random strings and
one of ordinary identifiers: a token whose log-likelihood ratio per
character is high enough counts as a random secret.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from adlens.llm.corpus import documents, id_and_text, sampled_texts

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: These two equal a search for any length followed by a length check, as every match runs to the end of its characters.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_CHARS = 12

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

TOKEN = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_=-]{20,}(?![^\W_])")
_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))

#: Documents whose words teach the model what ordinary identifiers look like.
TRAINING_DOCUMENTS = 2_000
TRAINING_TOKENS = 20_000

Span = tuple[str, int, int]


def _stretches(spans: list[Span]) -> list[list[int]]:
    """The stretches that the spans cover, in order and without overlap."""
    covered: list[list[int]] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    return covered


def _codes(token: str) -> np.ndarray:
    return _CODES[np.frombuffer(token.encode("ascii"), np.uint8)]


def _transitions(tokens: list[str]) -> np.ndarray:
    """Log-probabilities of each character after each other one."""
    counts = np.full((len(_ALPHABET), len(_ALPHABET)), 0.5)
    for token in tokens:
        codes = _codes(token)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def labelled_samples(words: list[str], seed: int = 11) -> tuple[list[str], list[str]]:
    """Training tokens: random strings, and identifiers built from words.

    Random strings are drawn evenly from the alphabets that keys use.
    Identifiers are one to three words in snake, kebab, path or camel case,
    some with a number, as names in code and addresses are.
    """
    random = np.random.default_rng(seed)
    alphabets = [_ALPHABET[:62], _ALPHABET[:64], string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits]
    keys = ["".join(random.choice(list(alphabets[i % 4]), 40)) for i in range(TRAINING_TOKENS // 4)]
    words = [w for w in words if w.isascii() and w.isalpha()] or ["value"]
    names = []
    for picked in random.choice(words, (TRAINING_TOKENS, 3)):
        joint, count = random.choice(["_", "-", "/", ""]), random.integers(1, 4)
        parts = picked[:count] if joint else [w.capitalize() for w in picked[:count]]
        names.append(joint.join(parts) + (f"{joint}{random.integers(0, 2100)}" if random.random() < 0.2 else ""))
    return keys, names


@dataclass(frozen=True)
class SecretFinder:
    """Log-likelihood ratios of character pairs, and the mean ratio from
    which a token is taken for random."""

    ratios: np.ndarray
    threshold: float = 0.75

    @classmethod
    def trained(cls, keys: list[str], names: list[str]) -> SecretFinder:
        return cls(_transitions(keys) - _transitions(names))

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio per character pair; above 0 speaks for a random string."""
        codes = _codes(token)
        return float(self.ratios[codes[:-1], codes[1:]].mean())

    def spans(self, text: str) -> list[Span]:
        """All secrets as (kind, start, end) in order; pattern matches stay
        as they are, and random tokens are added where no pattern matched."""
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        # Both lists are walked in order: a token needs only the first span that ends after its start.
        covered, at, random = _stretches(found), 0, []
        for m in TOKEN.finditer(text):
            start, end = m.span()
            while at < len(covered) and covered[at][1] <= start:
                at += 1
            if (at == len(covered) or end <= covered[at][0]) and self.score(m[0]) >= self.threshold:
                random.append(("random", start, end))
        found += random
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))

    def masked(self, text: str) -> str:
        """The text with each stretch of secrets replaced by a mask."""
        parts, at = [], 0
        for _, start, end in self.spans(text):
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text


def train_finder(docs: DataFrame) -> SecretFinder:
    """A finder whose ordinary identifiers come from the words of at most
    ``TRAINING_DOCUMENTS`` documents."""
    words = {word for text in sampled_texts(docs, TRAINING_DOCUMENTS) for word in text.split()}
    return SecretFinder.trained(*labelled_samples(sorted(words)))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, finder: SecretFinder | None = None) -> DataFrame:
    """Per document the number of secrets of each kind and their spans.

    Positions count code points, ends are exclusive. ``base_sha256`` is the
    hash of the list of pattern matches alone, so that two runs can be
    compared whatever the model. A NULL text counts as empty.
    """
    finder = finder or train_finder(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [finder.spans(text) for text in batch["text"]]
            base = [[s for s in spans if s[0] != "random"] for spans in found]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"]}
                | {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in found] for kind in KINDS}
                | {
                    "base_sha256": [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base],
                    "spans": [_listed(spans) for spans in found],
                }
            )[["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]]

    return id_and_text(docs).mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
    )


def mask_secrets(docs: DataFrame, finder: SecretFinder | None = None) -> DataFrame:
    """The documents with every secret in ``text`` masked; a NULL text stays
    NULL, other columns are unchanged."""
    finder = finder or train_finder(docs)

    def mask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[None if text is None else finder.masked(text) for text in batch["text"]])

    return docs.mapInPandas(mask, docs.schema)


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return scan_secrets(documents(spark, tables_dir))
