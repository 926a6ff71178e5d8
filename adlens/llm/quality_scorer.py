"""A fast quality score learnt from heuristics instead of labels.

Several overlapping heuristics judge every document; each may abstain.
Expectation-maximisation over all their votes estimates how accurate each one
is, and the resulting probabilities of being good train a linear model on a
bounded sample, over hashed features: character triples as written, and how much a text repeats
its words. The model alone then scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text, sampled_texts, steps
from adlens.llm.word_hashes import Words

#: Documents that the linear scorer is fitted on at most.
TRAINING_DOCUMENTS = 2_500
KEEP_FROM = 0.5

WEIGHT_BITS = 15
_GRADES = 10
#: Vowel signs and joiners belong to the letters.
_MARK = regex.compile(r"[^\w\s\p{M}\u200C\u200D]|_")
_LETTER = regex.compile(r"[\p{L}\p{M}]")
_LAST = regex.compile(r"[\w\p{M}.,]")
#: Words in which variety is measured, so that it doesn't fall with the length of a text.
STRETCH = 250


def _distinct_share(words: list[str]) -> float:
    """Share of distinct words, as the mean over the stretches of the text."""
    return sum(len(set(words[at : at + STRETCH])) for at in range(0, len(words), STRETCH)) / max(1, len(words))


def judge(text: str) -> list[int]:
    """Votes of the heuristics: 1 good, -1 bad, 0 abstains.

    Only few marks together with varied words speak for a text; the others
    look for one fault each, and its absence says nothing.
    """
    words = text.split()
    if not words:
        return [-1, 0, 0, 0, -1, 0]
    letters = max(1, len(_LETTER.findall(text)))
    marks = len(_MARK.findall(text)) / letters
    ends = sum(not _LAST.match(w[-1]) for w in words)
    distinct = _distinct_share(words)
    return [
        int(marks < 0.06 and distinct > 0.4) or -int(marks >= 0.1),
        -int(sum(map(str.isupper, text)) >= 0.3 * letters),
        -int(text.count("!") >= 0.3 * len(words)),
        -int(ends >= 0.3 * len(words)),
        -int(len(words) >= 20 and distinct <= 0.25),
        -int(sum(map(str.__eq__, words, words[1:])) >= 0.3 * len(words)),
    ]


def vote_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different patterns of votes in the whole corpus, at most three to
    the power of the number of heuristics, and how many documents have each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(tuple(judge(text)) for text in batch["text"])
            yield pd.DataFrame({"votes": [list(v) for v in found], "n": list(found.values())})

    votes = id_and_text(docs).select("text").mapInPandas(count, "votes array<int>, n long")
    rows = votes.groupBy("votes").agg(F.sum("n").alias("n")).sort("votes").collect()
    return np.array([r["votes"] for r in rows]), np.array([r["n"] for r in rows], np.float64)


def posterior(votes: np.ndarray, n: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of good for each pattern of votes, of which there are
    ``n`` each, by expectation-maximisation over the accuracies of the
    heuristics and the share of good documents."""
    accuracy, share = np.full(votes.shape[1], 0.9), 0.8
    good = np.full(len(votes), share)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy)))))
        right = np.where(votes > 0, good[:, None], 0) + np.where(votes < 0, 1 - good[:, None], 0)
        accuracy = np.clip((n @ right + 9) / (n @ np.abs(votes) + 10), 0.6, 0.99)
        share = (n @ good + 8) / (n.sum() + 10)
    return good


class Features:
    """Hashed character triples of several texts, and the grade of repetition of each."""

    def __init__(self, texts: list[str]):
        parts = [b" " + t.encode() + b"  " for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
        triples = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
        self.ids = np.append(triples >> np.uint32(32 - WEIGHT_BITS), [0, 0]).astype(np.int32)
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = Words(texts)
        distinct = [_distinct_share(words.hashes[a:b].tolist()) for a, b in zip(words.first[:-1], words.first[1:])]
        self.grades = np.minimum((np.array(distinct) * _GRADES).astype(int), _GRADES - 1)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of a text's triples, plus that of its grade and the constant."""
        return np.add.reduceat(weights[self.ids], self.starts) / self.sizes + weights[-1 - _GRADES + self.grades] + weights[-1]


def fit(texts: list[str], good: np.ndarray, rounds: int = 120) -> np.ndarray:
    """Weights of a logistic regression on the probabilities ``good``."""
    weights = np.zeros((1 << WEIGHT_BITS) + _GRADES + 1)
    if not texts:
        return weights
    x, squares = Features(texts), np.full(len(weights), 1e-8)
    weights[-1] = np.log((good.mean() + 0.01) / (1.01 - good.mean()))
    for _ in range(rounds):
        miss = (good - 1 / (1 + np.exp(-x.logits(weights)))) / len(texts)
        slope = np.bincount(x.ids, np.repeat(miss / x.sizes, x.sizes), len(weights))
        slope += np.bincount(len(weights) - 1 - _GRADES + x.grades, miss, len(weights))
        slope[-1] += miss.sum()
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def fit_quality(docs: DataFrame) -> np.ndarray:
    """Estimate how far the heuristics can be trusted from all documents,
    and fit the scorer on at most ``TRAINING_DOCUMENTS`` of them."""
    votes, n = vote_counts(docs)
    good = dict(zip(map(tuple, votes.tolist()), posterior(votes, n))) if len(n) else {}
    texts = sampled_texts(docs, TRAINING_DOCUMENTS)
    return fit(texts, np.array([good[tuple(judge(t))] for t in texts]))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document its ``score`` from 0 to 1 and whether it is ``kept``.

    A NULL text counts as empty; an empty text has no words to keep it for
    and is scored like any other.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for start, end in steps(texts):
                scores = 1 / (1 + np.exp(-Features(texts[start:end]).logits(weights)))
                yield pd.DataFrame({"doc_id": ids[start:end], "score": scores, "kept": scores >= KEEP_FROM})

    return id_and_text(docs).mapInPandas(score, "doc_id long, score double, kept boolean")


def quality_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = documents(spark, tables_dir)
    return score_quality(docs, fit_quality(docs))
