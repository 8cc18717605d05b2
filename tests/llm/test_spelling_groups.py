"""Spelling groups against all pairs of words.  All words here are made up."""

from __future__ import annotations

import random

import pytest

from wattline.llm import spelling_groups as S
from wattline.session import checkpoint_root


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("round_blocks", [S.ROUND_BLOCKS, 40])
def test_groups_equal_all_pairs(spark, monkeypatch, round_blocks):
    monkeypatch.setattr(S, "ROUND_BLOCKS", round_blocks)  # 40: many rounds
    checkpoint_root(spark)
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)} | {"x" * 3000, "x" * 2999, "漢字", "漢", "𝒳y", "𝒳z"}
    counts = {w: rng.choice([2, 3, 30, 31, 400, 5000]) for w in sorted(words)}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = S.spelling_groups(vocabulary).collect()
    assert len(found) == len(counts) and {r.word: tuple(r)[1:] for r in found} == plain_groups(counts)


def test_counts_and_empty_vocabulary(spark):
    checkpoint_root(spark)
    words = spark.createDataFrame([(w,) for w in ["a", "a", "b", "", "", None, None]], "word string")
    assert [tuple(r) for r in S.count_words(words).collect()] == [("a", 2)]
    assert S.spelling_groups(S.count_words(words.limit(0))).count() == 0
