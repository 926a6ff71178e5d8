"""Keeping good documents by weak supervision over simple quality rules.

Each rule looks at one property of a text and votes good, bad or abstains.
Nobody labels documents: expectation-maximisation estimates from the votes
alone how often each rule votes which way on good and on bad documents,
and a document stays if its posterior probability of being good is high
enough. One odd property is thus not fatal, as it is when every rule must
pass. Everything is made of Spark's own column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text
from adlens.operators.materialize import reuse

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5

GOOD, BAD, ABSTAIN = 1, -1, 0

_GAP, _WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: Letters with their vowel signs and joiners, which many scripts cannot do without, digits and white space.
_NO_MARKS = r"[\p{L}\p{M}\p{N}\u200C\u200D\x20\x09-\x0D]+"
#: Words in which repetition is measured, so that a long text isn't bad for its length.
STRETCH = 250

#: Property: vote bad from the first bound on, good below the second, else
#: abstain. Most rules see one fault only, so its absence says nothing and
#: they never vote good. Every fault concerns at least two rules; without
#: such overlap no accuracy could be estimated.
RULES = {
    "symbol_share": (0.2, None),
    "marks_share": (0.1, 0.06),
    "shouting_share": (0.3, None),
    "exclamations": (0.3, None),
    "repeated_share": (0.3, None),
    "duplicate_line_share": (0.3, None),
    "sameness": (0.8, None),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are compared by hash. Sorting them brings equal ones together;
    the positions of those with an equal neighbour, back in order, each
    cover three words or as many as the next position leaves.
    """

    def covered(positions: Column) -> Column:
        reach = F.transform(positions, lambda at, i: F.coalesce(F.least(F.lit(3), F.get(positions, i + 1) - at), F.lit(3)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        def alone(x: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(ordered, i + step)["w"] == x["w"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]

        return _with(F.sort_array(F.transform(F.filter(ordered, alone), lambda x: x["i"])), covered)

    def counted(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(distinct, 0).otherwise(_with(F.sort_array(placed), repeated))

    last = F.size(words) - 2
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(last, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _with(windows, counted)


def _distinct_words(words: Column) -> Column:
    """Distinct words of each stretch of the text, added up."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda n, at: n + F.size(F.array_distinct(F.slice(words, at, F.lit(STRETCH)))))


def _chars(column: str, but: str) -> Column:
    """Characters of the column once those of the pattern ``but`` are gone."""
    return F.length(F.regexp_replace(column, but, "")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, for every whole text (NULL: empty)."""
    hashes = F.transform(F.array_remove(F.split("text", _GAP), ""), lambda word: F.xxhash64(word))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    marks = F.regexp_replace("text", _NO_MARKS, "")
    texts = id_and_text(docs).withColumns({"words": hashes, "lines": lines, "marks": marks})
    return texts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _chars("text", _GAP).alias("word_chars"),
        _chars("marks", r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        _distinct_words(F.col("words")).alias("n_distinct"),
        _chars("marks", "[^!]+").alias("n_exclamations"),
        _chars("text", r"[^\p{Lu}]+").alias("n_capitals"),
        F.length("marks").alias("n_marks"),
    )


def _votes() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    properties = {
        "symbol_share": F.col("n_symbols") / words,
        "marks_share": F.col("n_marks") / chars,
        "shouting_share": F.col("n_capitals") / chars,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "sameness": 1 - F.col("n_distinct") / words,
        "exclamations": F.col("n_exclamations") / words,
    }
    return {
        name: F.when(properties[name] >= bad, BAD)
        .when(F.lit(False) if good is None else properties[name] < good, GOOD)
        .otherwise(ABSTAIN)
        for name, (bad, good) in RULES.items()
    }


def _probability(accuracies: dict[str, float], prior: float) -> Column:
    """Probability of good, given the votes: each counts as much as its
    rule's accuracy deserves, and abstaining says nothing."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, accuracy in accuracies.items():
        odds = odds + F.col(rule) * math.log(accuracy / (1 - accuracy))
    return 1 / (1 + F.exp(-odds))


def learn_rules(voted: DataFrame, rounds: int = 10) -> tuple[dict[str, float], float]:
    """Expectation-maximisation over the distinct vote patterns.

    There are at most three to the power of the number of rules, whatever
    the number of documents; each round is one aggregation over them that
    returns the new rates. Returns how often each rule is right when it
    votes, and the share of good documents. Rules are taken to be better
    than chance.
    """
    patterns = reuse(voted.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")))
    accuracies, prior = dict.fromkeys(RULES, 0.9), 0.8
    for _ in range(rounds):
        good = _probability(accuracies, prior)
        right = {
            rule: F.sum(F.col("n") * F.when(F.col(rule) == GOOD, good).when(F.col(rule) == BAD, 1 - good))
            for rule in RULES
        }
        total = patterns.agg(
            F.sum("n").alias("all"),
            F.sum(F.col("n") * good).alias("good"),
            *[sums.alias(f"{rule}_right") for rule, sums in right.items()],
            *[F.sum(F.col("n") * F.abs(rule)).alias(f"{rule}_votes") for rule in RULES],
        ).first()
        if not total["all"]:
            break
        prior = (total["good"] + 8) / (total["all"] + 10)
        for rule in RULES:
            rate = ((total[f"{rule}_right"] or 0) + 9) / (total[f"{rule}_votes"] + 10)
            accuracies[rule] = min(max(rate, 0.6), 0.99)
    return accuracies, prior


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and those of which
    more than half lies in repeated three-word windows; they are never
    kept. NULL and empty texts have no words and fail. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    counts = reuse(measure(docs).withColumns(_votes()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    p_good = _probability(*learn_rules(counts))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (p_good >= KEEP_PROBABILITY)).alias("kept"),
        p_good.alias("p_good"),
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(documents(spark, tables_dir))
