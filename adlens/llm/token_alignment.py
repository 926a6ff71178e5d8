"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the two are linked and the text is cut into groups, the smallest
stretches that both vocabularies can express. All documents of a batch are
merged in lockstep: one vector holds every document's place among the tokens
of A and of B, and each step advances whichever ends first, notes the places
where both end together, and drops the documents that are done. Long
documents take part as several stretches, so that none outlasts the others.

How often two ids are linked is counted over all documents. Only tokens of
which one ends with the other can be linked, which bounds the number of
different pairs by the vocabularies: no more than the bytes of all their
tokens, however large the corpus is. That table is small enough to send to
every task.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, ZstdDecompressor

from adlens.llm.corpus import documents, id_and_text, steps
from adlens.operators.materialize import reuse

#: The vocabulary of byte_bpe_50k.json in the form that the faster encoder reads.
RANKS_A = "byte_bpe_50k.tiktoken"
MODEL_B = "piece_bpe_32k.model"
#: How A splits a text before it merges bytes.
SPLIT_A = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of a document that one place of the state vector merges.
STRETCH = 512
#: Characters of the words whose ids a worker keeps, and how many of them.
_KEPT_CHARS, _KEPT_WORDS = 32, 500_000

_ID = np.uint16
_PAIR = np.uint32
_SPACE, _BYTE = "▁", re.compile("<0x([0-9A-F]{2})>")
_TEXT_CHARS = 1 << 19


class ByteTokens:
    """Tokenizer A, which starts from single bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("A", pat_str=SPLIT_A, mergeable_ranks=ranks, special_tokens={})
        self.tokens = np.array(sorted(ranks, key=ranks.get), object)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text."""
        return np.array(self._encoding.encode_ordinary(" " + text), _ID)


class PieceTokens:
    """Tokenizer B, which puts a space before the text itself.

    None of its pieces has a space after another character, so the ids of a
    text are those of its words, each with the spaces before it.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        spelled = [(p, _BYTE.fullmatch(p)) for p in pieces]
        self.tokens = np.array([bytes.fromhex(b[1]) if b else p.replace(_SPACE, " ").encode() for p, b in spelled], object)
        self._gap = _ID(self._model.piece_to_id(_SPACE)).tobytes()
        self._known: dict[str, bytes] = {"": self._gap}

    def _word(self, word: str) -> bytes:
        """Ids of a space and the word."""
        ids = self._known.get(word)
        if ids is None:
            ids = np.array(self._model.encode(word), _ID).tobytes()
            if len(word) <= _KEPT_CHARS:
                if len(self._known) > _KEPT_WORDS:
                    self._known = {"": self._gap}
                self._known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text."""
        words = text.split(" ") if "  " not in text and text[:1] != " " else [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        return np.frombuffer(b"".join(map(self._word, words)), _ID)


@cache
def _tokenizers(folder: str) -> tuple[ByteTokens, PieceTokens, np.ndarray]:
    """Both tokenizers of this process, and each id as text before each separator."""
    a, b = ByteTokens(os.path.join(folder, RANKS_A)), PieceTokens(os.path.join(folder, MODEL_B))
    written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(1 << 16)]
    return a, b, np.array(written, object)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in A, in B) of the tokens that end at the same byte.

    ``ends_a`` and ``ends_b`` rise over all documents of the batch, which
    begin at the bytes ``starts``; both end with the last document.
    """
    size = int(ends_a[-1]) if len(ends_a) else 0
    begin = np.union1d(starts[starts < size], np.arange(0, size, STRETCH))
    a, b = np.searchsorted(ends_a, begin, "right"), np.searchsorted(ends_b, begin, "right")
    last_a, last_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    links = [np.zeros((2, 0), np.int64)]
    while True:
        going = (a < last_a) & (b < last_b)
        if not going.all():
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
        if not len(a):
            break
        at_a, at_b = ends_a[a], ends_b[b]
        together = at_a == at_b
        links.append(np.stack([a[together], b[together]]))
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
    found = np.sort(np.concatenate(links, axis=1), axis=1)  # both rise together
    return found[0], found[1]


def _in_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
    """Ids with their separators, as places in the table of written ids: a
    group's ids of A come first, then those of B."""
    sizes_a, sizes_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    out = np.empty(len(ids_a) + len(ids_b), np.int64)
    for ids, cut, sizes, before, mark in ((ids_a, cut_a, sizes_a, cut_b - sizes_b, 1), (ids_b, cut_b, sizes_b, cut_a, 2)):
        marks = np.zeros(len(ids), np.int64)
        marks[cut] = mark << 16
        out[np.arange(len(ids)) + np.repeat(before + 1, sizes)] = marks + ids
    return out


def align(texts: list[str], folder: str) -> pd.DataFrame:
    """Per text ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and its
    links in order, compressed, each as one number for both ids."""
    a, b, written = _tokenizers(folder)
    tokens, starts = [], [0]
    for text in texts:
        ids_a, ids_b = (a.encode(text), b.encode(text)) if text else (np.empty(0, _ID),) * 2
        whole = b" " + text.encode("utf-8", "replace")
        if any(b"".join(t.tokens[ids].tolist()) != whole for t, ids in ((a, ids_a), (b, ids_b))):
            ids_a = ids_b = np.empty(0, _ID)
        tokens.append((ids_a, ids_b))
        starts.append(starts[-1] + (len(whole) if len(ids_a) else 0))
    all_a, all_b = (np.concatenate(side) for side in zip(*tokens))
    lengths = [np.fromiter(map(len, t.tokens), np.int64) for t in (a, b)]
    cut_a, cut_b = merge(np.cumsum(lengths[0][all_a]), np.cumsum(lengths[1][all_b]), np.array(starts))
    pairs = all_a[cut_a].astype(_PAIR) * _PAIR(len(b.tokens)) + all_b[cut_b]
    spelled = written[_in_groups(all_a, all_b, cut_a, cut_b)]

    n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
    first_link = np.searchsorted(cut_a, np.cumsum(np.append(0, n_a)))
    first_token = np.cumsum(np.append(0, n_a + n_b))
    groups = [b"".join(spelled[i:j].tolist())[:-1] for i, j in zip(first_token, first_token[1:])]
    pack = ZstdCompressor(level=1).compress
    return pd.DataFrame(
        {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(first_link),
            "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            "links": [pack(pairs[i:j].tobytes()) for i, j in zip(first_link, first_link[1:])],
        }
    )


def _unpacked(links: pd.Series) -> list[np.ndarray]:
    unpack = ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x), _PAIR) for x in links]


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, times = np.unique(np.concatenate(_unpacked(batch["links"])), return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "times": times})

    return aligned.select("links").mapInPandas(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document with the tokens of both tokenizers (``n_a``,
    ``n_b``), the groups between common ends (``n_groups``,
    ``groups_sha256``), and its links: ``n_links``, ``n_best`` (links whose
    pair is the most frequent one of its id of B in all documents, ties
    included) and ``count_sum`` (over the links, how often their pair is
    linked in all documents).

    NULL and empty texts have no tokens, and neither have texts that a
    tokenizer does not give back byte for byte. Repeated rows count once
    each. An empty table gives an empty result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def per_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in steps(texts, _TEXT_CHARS):
                found = align(texts[start:end], folder)
                found.insert(0, "doc_id", batch["doc_id"].to_numpy()[start:end])
                yield found

    # Ids as text: pandas turns whole numbers next to a NULL into floats, which changes large ones.
    columns = "doc_id string, n_a long, n_b long, n_groups long, groups_sha256 string"
    named = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
    aligned = reuse(named.mapInPandas(per_text, f"{columns}, links binary"))

    counts = _pair_counts(aligned).toPandas().sort_values("pair")  # bounded by the vocabularies
    size_b = len(_tokenizers(folder)[1].tokens)
    best = counts["times"] == counts.groupby(counts["pair"] % size_b)["times"].transform("max")
    table = docs.sparkSession.sparkContext.broadcast(
        (counts["pair"].to_numpy(_PAIR), counts["times"].to_numpy(np.int64), best.to_numpy(bool))
    )

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, times, is_best = table.value
        for batch in batches:
            n_links, n_best, total = (np.zeros(len(batch), np.int64) for _ in range(3))
            for i, links in enumerate(_unpacked(batch["links"])):
                at = np.searchsorted(pairs, links)
                n_links[i], n_best[i], total[i] = len(at), is_best[at].sum(), times[at].sum()
            yield batch.drop(columns="links").assign(n_links=n_links, n_best=n_best, count_sum=total)

    weighed = aligned.mapInPandas(weigh, f"{columns}, n_links long, n_best long, count_sum long")
    return weighed.withColumn("doc_id", F.col("doc_id").cast("long"))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the byte-level and the word-piece tokens of every document."""
    return align_tokens(documents(spark, tables_dir))
