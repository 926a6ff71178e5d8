"""Replacing personal data with made-up values of the same kind and form.

A detected entity is replaced by a value derived from it with a secret
key, so that it gets the same replacement wherever it occurs, and nobody
without the key can go back. The replacement keeps the type, the script,
the separators and the letter case; card numbers keep a valid or invalid
check digit, and names the gender that their title tells. A name that has a
title once is replaced in the whole document. Distinct
entities must stay distinct: all derived values are compared with each
other and with the real ones, and those that clash are derived anew.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.corpus import documents, id_and_text
from adlens.operators.materialize import reuse

KEY = b"replace this key for data that must stay private"

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CARD = r"(?<![\d.])\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
_PHONE_FORMS = (
    r"(?:\+\d{1,3}[ -]?\d{2,4}|(?:\+\d{1,3}[ -]?)?\(\d{2,4}\)|0\d{1,3})[ -]?\d{3,4}[ -]\d{3,4}",
    r"\d{3}[ -]\d{3}[ -]\d{4}",  # without a plus, a bracket or a zero, other groups are ordinary numbers
    r"\+\d(?:[ ./-]?(?:\(\d{1,4}\)|\d)){6,14}",  # international, grouped in any way or not at all
    r"(?:\(\d{3}\)[ .]?|\d{3}\.)\d{3}\.\d{4}",
    r"0\d(?:[ .-]\d{2}){4}",
    r"0[1-9]\d{0,3}[ /-]?\d{5,8}",
    r"[2-9]\d{2}[2-9]\d{6}",
)
PHONE = rf"(?<![\w.])(?:{'|'.join(_PHONE_FORMS)})(?!\w)"
#: Titles that tell the gender of the name after them.
FEMALE_TITLES = ("Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra.", "г-жа", "госпожа")
MALE_TITLES = ("Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "г-н", "господин")
_TITLES = "|".join(re.escape(t) for t in (*FEMALE_TITLES, *MALE_TITLES))
NAME = rf"(?<!\w)(?P<title>{_TITLES})\x20(?P<names>[^\W\d_a-zа-я][^\W\d_]+(?:\x20[^\W\d_a-zа-я][^\W\d_]+)?)(?!\w)"

#: Each pattern runs only on texts that hold a character or word it needs.
_EMAILS = re.compile(f"(?P<email>{EMAIL})")
_NUMBERS = re.compile(f"(?P<card>{CARD})|(?P<address>{ADDRESS})|(?P<phone>{PHONE})")
_NAMES = re.compile(NAME)
_DIGIT = re.compile(r"\d")

#: Syllables of made-up names, and their endings by gender, for each script.
_SYLLABLES = {
    "latin": "ba be bi bo da de do fa fe ga go ha he jo ka ke ki la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se ta te ti to va ve vi".split(),
    "cyrillic": "ба бе ви во га да де жа за ка ко ла ле ли ма ми мо на не ни но па ра ре ро са се та ти то".split(),
}
_ENDINGS = {
    ("latin", "female"): ["na", "ra", "lia"], ("latin", "male"): ["n", "rd", "s"], ("latin", "family"): ["ner", "son", "mont"],
    ("cyrillic", "female"): ["на", "ра", "лия"], ("cyrillic", "male"): ["н", "р", "л"], ("cyrillic", "family"): ["нко", "ук", "ян"],
}
_MENTIONS = "doc_id long, kind string, value string"


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _luhn(digits: str) -> int:
    """Sum that is a multiple of ten for a valid card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(digits, len(digits) % 2)]
    return sum(d - 9 if d > 9 else d for d in doubled)


def _names(text: str) -> list[tuple[int, int, str, str]]:
    """Names with a title, and all other places where the same names stand."""
    titled = [("female" if m["title"] in FEMALE_TITLES else "male", m["names"].split(" "), m.start("names")) for m in _NAMES.finditer(text)]
    roles, spellings, found = {}, set(), {}
    # Full names first: they tell whether a name that stands alone is a first name.
    for gender, words, at in sorted(titled, key=lambda name: -len(name[1])):
        for i, word in enumerate(words):
            role = gender if i < len(words) - 1 or roles.get(word.lower()) == gender else "family"
            roles.setdefault(word.lower(), role)
            spellings |= {word, word.upper(), word.capitalize()}
            found[at] = (at, at + len(word), f"name_{role}", word.lower())
            at += len(word) + 1
    if spellings:
        # A genitive keeps its ending.
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(sorted(spellings, key=len, reverse=True))})(?=s?(?!\w))", text):
            found.setdefault(m.start(), (*m.span(), f"name_{roles[m[0].lower()]}", m[0].lower()))
    return list(found.values())


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Entities as (start, end, kind, value) in order; two spellings of one
    entity have one value. Where two overlap, the first one counts, and of
    two with the same start the longer one."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in _EMAILS.finditer(text)]
    if _DIGIT.search(text):
        for m in _NUMBERS.finditer(text):
            found.append((*m.span(), m.lastgroup, m[0] if m.lastgroup == "address" else _digits(m[0])))
    if any(title in text for title in (*FEMALE_TITLES, *MALE_TITLES)):
        found += _names(text)
    apart, last = [], 0
    for mention in sorted(found, key=lambda mention: (mention[0], -mention[1])):
        if mention[0] >= last:
            apart.append(mention)
            last = mention[1]
    return apart


def surrogate(kind: str, value: str, attempt: int = 0, key: bytes = KEY) -> str:
    """The made-up value for an entity; another ``attempt`` gives another one."""
    digest = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=key[:64]).digest()
    stream = int.from_bytes(digest, "little")

    def draw(n: int) -> int:
        nonlocal stream
        if stream < n:
            stream = int.from_bytes(hashlib.blake2b(digest + str(stream).encode(), key=key[:64]).digest(), "little")
        stream, drawn = divmod(stream, n)
        return drawn

    if kind == "address":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind.startswith("name_"):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        syllables, endings = _SYLLABLES[script], _ENDINGS[script, kind.removeprefix("name_")]
        count = 2 + draw(2) + attempt // 4
        return "".join(syllables[draw(len(syllables))] for _ in range(count)) + endings[draw(len(endings))]
    keep = value.rfind(".") if kind == "email" else len(value)
    made = "".join(
        str(draw(10)) if c.isdigit() else chr(97 + draw(26)) if c.isalpha() else c for c in value[:keep]
    ) + value[keep:]
    if kind == "card" and _luhn(value) % 10 == 0:
        made = next(made[:-1] + str(d) for d in range(10) if _luhn(made[:-1] + str(d)) % 10 == 0)
    return made


def _in_form_of(original: str, made: str, kind: str) -> str:
    """``made`` with the separators and the letter case of ``original``."""
    if kind in ("card", "phone"):
        digits = iter(made)
        return "".join(next(digits) if c.isdigit() else c for c in original)
    return made.upper() if original.isupper() else made.capitalize() if original[0].isupper() else made


def _clashing(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities whose replacement is another's too, or is a real entity; of
    those that share one, the smallest keeps it."""

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [surrogate(*row, key) for row in batch[["kind", "value", "attempt"]].itertuples(index=False)]
            yield batch.assign(made=made)

    derived = entities.mapInPandas(derive, "kind string, value string, attempt int, made string")
    owners = derived.groupBy("kind", "made").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = derived.join(owners, ["kind", "made"]).where("value != owner")
    real = derived.join(entities.select("kind", F.col("value").alias("made")), ["kind", "made"], "left_semi")
    return shared.select("kind", "value").unionByName(real.select("kind", "value")).distinct()


def attempts_needed(entities: DataFrame, key: bytes = KEY) -> DataFrame:
    """The distinct entities (kind, value) whose first replacement clashed,
    with the ``attempt`` that does not."""
    tried = reuse(entities.select("kind", "value", F.lit(0).alias("attempt")))
    while True:
        clashing = reuse(_clashing(tried, key))
        if clashing.isEmpty():
            return tried.where("attempt > 0")
        again = clashing.withColumn("more", F.lit(1))
        tried = reuse(
            tried.join(again, ["kind", "value"], "left").select(
                "kind", "value", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")
            )
        )


def replace_personal_data(docs: DataFrame, key: bytes = KEY) -> DataFrame:
    """Per document its text with every entity replaced, and how many were.

    A NULL text counts as empty. Repeated rows are treated alike; an empty
    table gives an empty result.
    """
    texts = id_and_text(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, *m[2:]) for i, text in zip(batch["doc_id"], batch["text"]) for m in mentions(text)]
            yield pd.DataFrame(found, columns=["doc_id", "kind", "value"]).drop_duplicates()

    found = reuse(texts.mapInPandas(find, _MENTIONS))
    later = attempts_needed(found.select("kind", "value").distinct(), key)
    special = reuse(
        found.join(later, ["kind", "value"])
        .groupBy("doc_id")
        .agg(F.to_json(F.collect_set(F.struct("kind", "value", "attempt"))).alias("attempts"))
    )
    if special.isEmpty():
        texts = texts.withColumn("attempts", F.lit(None).cast("string"))
    else:
        texts = texts.join(special, "doc_id", "left")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, attempts in zip(batch["doc_id"], batch["text"], batch["attempts"]):
                tries = {} if not attempts else {(r["kind"], r["value"]): r["attempt"] for r in json.loads(attempts)}
                parts, at, count = [], 0, 0
                for start, end, kind, value in mentions(text):
                    made = surrogate(kind, value, tries.get((kind, value), 0), key)
                    parts += [text[at:start], _in_form_of(text[start:end], made, kind)]
                    at, count = end, count + 1
                rows.append((doc_id, "".join([*parts, text[at:]]), count))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_replaced"])

    return texts.mapInPandas(rewrite, "doc_id long, text string, n_replaced long")


def personal_data_surrogates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(documents(spark, tables_dir))
