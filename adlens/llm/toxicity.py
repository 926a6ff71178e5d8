"""Toxic spans and document scores from a linear-chain conditional random field.

Every word of a text is toxic or not. What speaks for either are the word
itself and its beginnings, hashed to weights, and the state of the word
before. The forward-backward algorithm gives each word's probability of
being toxic; their sum and maximum give the document's score.

Only documents are labelled, so word labels are made first: in a toxic
document, a word is toxic if it or one of its beginnings occurs in toxic
documents much more often than in others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.corpus import bounded_sample, documents, id_and_text, steps
from adlens.llm.word_hashes import Words
from adlens.operators.joins import broadcast_if_small
from adlens.operators.materialize import reuse
from adlens.sources.tables import read_table

#: Labelled documents of each class that the model is fitted on at most.
TOXIC_DOCUMENTS, CLEAN_DOCUMENTS = 600, 1_400
TOXIC_FROM = 0.3

#: Bytes of a word's beginnings; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6, 7)
WEIGHT_BITS = 18

#: Log-odds from which a word of a toxic document is labelled toxic.
_TELLING = np.log(20.0)
#: Share of the toxic documents in which a feature must occur to tell anything.
_COMMON = 0.01


def _prepared(text: str) -> str:
    small = text.lower()
    return small if len(small) == len(text) else text


class Chain:
    """Words of several texts in one row, with the ids of their features."""

    def __init__(self, texts: list[str]):
        self.words = words = Words([_prepared(t) for t in texts], letters_only=True)
        lengths = words.ends - words.starts
        ids = [
            (words.part(np.minimum(lengths, size or 1 << 30)) + np.uint64(size * 0x9E3779B1)) * np.uint64(0xD6E8FEB86659FD93)
            for size in BEGINNINGS
        ]
        self.features = (np.stack(ids, axis=1) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)
        self.first = words.first
        self.n = len(words.hashes)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.opens = np.zeros(self.n, bool)
        self.opens[self.first[:-1][np.diff(self.first) > 0]] = True
        self.closes = np.append(self.opens[1:], True)[: self.n]


def _products(m: np.ndarray) -> np.ndarray:
    """All running products of 2x2 matrices, scaled; ``m`` has shape (n, 2, 2).

    Neighbours are multiplied first and the half as long row is solved the
    same way, so every step is one array operation.
    """
    if len(m) < 2:
        return m
    pairs = _times(m[0 : len(m) - 1 : 2], m[1::2])
    halves = _products(pairs)
    out = np.empty_like(m)
    out[0], out[1::2] = m[0], halves
    out[2::2] = _times(halves[: len(out[2::2])], m[2::2])
    return out


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty_like(a)
    for i in (0, 1):
        for j in (0, 1):
            out[:, i, j] = a[:, i, 0] * b[:, 0, j] + a[:, i, 1] * b[:, 1, j]
    return out / out.max(axis=(1, 2), keepdims=True)


@dataclass
class ToxicityModel:
    """Feature weights, transition scores, and the document score's coefficients."""

    weights: np.ndarray
    moves: np.ndarray
    scoring: np.ndarray

    def marginals(self, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the summed
        probabilities of each move between states."""
        if not chain.n:
            return np.zeros(0), np.zeros((2, 2))
        score = np.clip(self.weights[chain.features].sum(axis=1) + self.weights[-1], -30, 30)
        seen = np.stack([np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))], axis=1)
        move = np.exp(self.moves)
        ahead = move[None] * seen[:, None, :]
        forward = ahead.copy()
        forward[chain.opens] = seen[chain.opens][:, None, :]
        forward = _products(forward)[:, 0, :]
        backward = np.ones_like(ahead)
        inner = np.flatnonzero(~chain.closes)
        backward[inner] = ahead[inner + 1]
        backward = _products(backward[::-1].transpose(0, 2, 1))[::-1].sum(axis=1)
        both = forward * backward
        both /= both.sum(axis=1, keepdims=True)
        pairs = forward[inner][:, :, None] * ahead[inner + 1] * backward[inner + 1][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both[:, 1], pairs.sum(axis=0)

    def evidence(self, chain: Chain, toxic: np.ndarray, n_texts: int) -> np.ndarray:
        """Per text: a constant, the logarithm of the expected number of toxic words, and the highest probability."""
        total, most = np.zeros(n_texts), np.zeros(n_texts)
        np.add.at(total, chain.text, toxic)
        np.maximum.at(most, chain.text, toxic)
        return np.stack([np.ones(n_texts), np.log(total + 0.01), most], axis=1)

    def scores(self, chain: Chain, toxic: np.ndarray, n_texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(chain, toxic, n_texts) @ self.scoring))


def _word_labels(chain: Chain, toxic_text: np.ndarray) -> np.ndarray:
    """Toxic words of toxic texts, by how much more often their features occur there."""
    size, telling = 1 << WEIGHT_BITS, np.full(chain.n, -np.inf)
    totals = [max(1, (toxic_text == c).sum()) for c in (0, 1)]
    for column in chain.features.T:
        pairs = np.unique(column.astype(np.int64) * len(toxic_text) + chain.text)
        feature, label = pairs // len(toxic_text), toxic_text[pairs % len(toxic_text)]
        clean, toxic = (np.bincount(feature[label == c], minlength=size) for c in (0, 1))
        odds = np.log((toxic + 1) / totals[1]) - np.log((clean + 1) / totals[0])
        odds[toxic < max(6, _COMMON * totals[1])] = -np.inf
        telling = np.maximum(telling, odds[column])
    return (telling > _TELLING) & (toxic_text[chain.text] == 1)


def train(texts: list[str], toxic: np.ndarray, toxic_share: float, rounds: int = 20) -> ToxicityModel:
    """Fit the model on whole texts labelled 1 (toxic) or 0.

    Weights follow the gradient of the likelihood of the word labels. The
    document score is a logistic regression on the sums, weighted so that
    toxic texts count by ``toxic_share``. Without texts of both classes
    every text scores that share.
    """
    model = ToxicityModel(np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((2, 2)), np.zeros(3))
    share = min(max(toxic_share, 0.001), 0.999)
    model.scoring[0] = np.log(share / (1 - share))
    if len(np.unique(toxic)) < 2:
        return model
    chain = Chain(texts)
    labels = _word_labels(chain, toxic).astype(float)
    inner = np.flatnonzero(~chain.closes)
    moved = np.zeros((2, 2))
    np.add.at(moved, (labels[inner].astype(int), labels[inner + 1].astype(int)), 1)
    squares, move_squares = np.full(len(model.weights), 1e-6), np.full((2, 2), 1e-6)
    model.weights[-1] = -2.0
    flat = chain.features.ravel()
    for _ in range(rounds):
        expected, moves = model.marginals(chain)
        miss = labels - expected
        slope = np.append(np.bincount(flat, np.repeat(miss, len(BEGINNINGS)), 1 << WEIGHT_BITS), miss.sum()) - 0.05 * model.weights
        squares += slope**2
        model.weights += 0.7 * slope / np.sqrt(squares)
        slope = moved - moves
        move_squares += slope**2
        model.moves += 0.2 * slope / np.sqrt(move_squares)
    x = model.evidence(chain, model.marginals(chain)[0], len(texts))
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ model.scoring, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.5 * model.scoring
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(3)
        model.scoring += np.clip(np.linalg.solve(curve, slope), -0.5, 0.5)
    return model


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a fixed quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents of each class,
    without the held-out ones. NULL labels are left out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    picked = bounded_sample(known.where("toxic = 1"), TOXIC_DOCUMENTS).unionByName(
        bounded_sample(known.where("toxic = 0"), CLEAN_DOCUMENTS)
    )
    picked = broadcast_if_small(reuse(picked.distinct()), TOXIC_DOCUMENTS + CLEAN_DOCUMENTS)
    sample = id_and_text(docs).join(picked, "doc_id").orderBy("doc_id").toPandas()
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document its ``score``, whether it is ``predicted`` toxic, and
    the code point offsets of its toxic words as ``spans``.

    A NULL or empty text has no words and scores as one without a toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for start, end in steps(texts):
                chain = Chain(texts[start:end])
                toxic, _ = shared.value.marginals(chain)
                scores = shared.value.scores(chain, toxic, end - start)
                spans: list[list[str]] = [[] for _ in range(end - start)]
                words = chain.words
                for at in np.flatnonzero(toxic >= 0.5):
                    text = chain.text[at]
                    before = bytes(words.data[words.text_starts[text] : words.starts[at]]).decode()
                    inside = bytes(words.data[words.starts[at] : words.ends[at]]).decode()
                    spans[text].append(f"{len(before)}:{len(before) + len(inside)}")
                yield pd.DataFrame(
                    {
                        "doc_id": ids[start:end],
                        "score": scores,
                        "predicted": (scores >= TOXIC_FROM).astype(int),
                        "spans": [",".join(s) for s in spans],
                    }
                )

    scored = id_and_text(docs).mapInPandas(score, "doc_id long, score double, predicted int, spans string")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    docs = documents(spark, tables_dir)
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
