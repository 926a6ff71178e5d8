"""Ranked search, token alignment and near-duplicate vectors against plain
Python versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlens.llm import near_vectors, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = {
    100: None, 101: "", 102: " \n\t ", 103: "a  b\tc\n d ", 104: " lead", 105: "a▁b", 106: "\x00x", 107: "<s> </s><|endoftext|><0x41>",
    108: "नमस्ते दुनिया 😀 é", 109: "x" * 5000, 110: "ÀÉ Àé àé 12 12", 111: "...", 112: "same words here", 113: "same words here",
}


def lowered(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_merge_finds_every_common_end():
    random = np.random.default_rng(4)
    for size in (1, 700, 5000):
        ends = [np.union1d(random.choice(np.arange(1, size + 1), max(1, size // 3), False), size) for _ in range(2)]
        starts = np.array([0, size])
        a, b = token_alignment.merge(*ends, starts)
        common = np.intersect1d(*ends)
        assert (ends[0][a] == common).all() and (ends[1][b] == common).all()


def plain_alignment(text: str | None, a: Tokenizer, b: SentencePieceProcessor, spelled: dict[int, bytes]):
    """Groups of (ids of A, ids of B), from byte offsets."""
    whole = (" " + (text or "")).encode()
    ids_a = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(spelled[i] for i in ids_a) != whole or b"".join(bytes_b) != whole:
        return []
    ends_a, ends_b = np.cumsum([len(spelled[i]) for i in ids_a]), np.cumsum([len(x) for x in bytes_b])
    groups, common = defaultdict(lambda: ([], [])), sorted(set(ends_a) & set(ends_b))
    for side, ids, ends in ((0, ids_a, ends_a), (1, ids_b, ends_b)):
        for i, end in zip(ids, ends):
            groups[next(c for c in common if c >= end)][side].append(i)
    return [groups[c] for c in common]


def groups_of_vectors() -> dict[int, list | None]:
    random = np.random.default_rng(11)
    near = lambda v, size, n: v + size * random.normal(size=(n, len(v))) * np.linalg.norm(v) / len(v) ** 0.5
    single = random.normal(size=(300, 24))
    found = [*single, *near(single[0], 0.1, 400), *near(single[1], 0.32, 60), *(single[2:40] * 3), *([single[5]] * 50)]
    odd = [None, [], [0.0] * 24, [1.0, None], [1.0, float("nan")], [float("inf")] * 24, [1e200] * 24, [2e-200] * 24]
    return dict(enumerate([*(v.tolist() for v in found), *odd]))


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 128)
    vectors = groups_of_vectors()
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, rep string")
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(rows, window=32).collect()}
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in vectors.items() if v and None not in v and 0 < max(map(abs, v)) < math.inf and v[-1] == v[-1]}
    ids, units = np.array(list(usable)), np.array([v / np.linalg.norm(v) for v in usable.values()])
    linked = units @ units.T >= near_vectors.SIMILAR
    root = ids.copy()
    for _ in ids:
        root = np.where(linked, root[None, :], len(vectors)).min(axis=1)
    links = dict(zip(ids.tolist(), (linked.sum(axis=1) - 1).tolist()))
    roots = dict(zip(ids.tolist(), root.tolist()))
    assert found.keys() == vectors.keys()
    right = [found[i]["n_links"] == links.get(i, 0) and found[i]["component_id"] == roots.get(i, i) for i in vectors]
    assert np.mean(right) >= 0.99
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in found.values())
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in vectors if i not in links)


def test_near_vectors_of_empty_tables_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0
    found = near_vectors.near_vectors(rows).sort("vec_id").collect()
    assert [tuple(r) for r in found] == [(None, 0, None, True), (7, 1, 7, True), (7, 1, 7, True)]


def test_more_passes_for_larger_tables():
    passes = [near_vectors.passes_for(n) for n in (0, 1, 10**4, 10**6, 10**9)]
    assert passes == sorted(passes) and passes[0] >= 4 and passes[-1] > 2 * passes[0]
