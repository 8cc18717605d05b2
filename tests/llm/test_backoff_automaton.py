"""The automaton of n-grams against a recursive formula over plain counts.  All texts here are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import backoff_lm as B


def plain_score(words: list[str], order: int, counts: Counter, texts: int, total: int, different: int) -> float:
    def chance(context: tuple, word: str) -> float:
        if not context:
            return (counts[(word,)] + 0.5) / (total + 0.5 * (different + 1))
        seen = texts if set(context) == {"<s>"} else counts[context]
        share = B.LONGER_SHARE * seen / (seen + B.HALF_COUNT)
        return share * counts[(*context, word)] / max(seen, 1) + (1 - share) * chance(context[1:], word)

    padded = ["<s>"] * (order - 1) + words
    return sum(math.log10(chance(tuple(padded[k:k + order - 1]), word)) for k, word in enumerate(words))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
@pytest.mark.parametrize("segment", [1024, 3])
def test_automaton_equals_plain_counts(monkeypatch, order, segment):
    monkeypatch.setattr(B, "SEGMENT", segment)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcdefgh", [30, 20, 9, 5, 4, 3, 2, 1], k=rng.choice([0, 1, 2, 5, 40, 100]))) for _ in range(60)]
    training = np.array([k % 3 > 0 for k in range(len(texts))])
    ended = [[*text.split(), "</s>"] for text in texts]
    counts = Counter()
    for words in (w for w, t in zip(ended, training) if t):
        padded = ["<s>"] * (order - 1) + words
        for k in range(order - 1, len(padded)):
            for length in range(1, order + 1):
                counts[tuple(padded[k + 1 - length:k + 1])] += 1
    total, different = sum(n for w, n in counts.items() if len(w) == 1), sum(len(w) == 1 for w in counts)
    keys, which, _, bounds = B._block_keys(pa.table({"text": texts}), order)
    learnt = np.repeat(training, np.diff(bounds))
    held = np.bincount(which[:, learnt].ravel(), minlength=len(keys))
    chance = (held[which[0]] + 0.5) / (total + 0.5 * (different + 1))
    found = B.Automaton(which, bounds, held, int(training.sum()), chance).score(bounds)
    expected = [plain_score(words, order, counts, int(training.sum()), total, different) for words in ended]
    assert np.allclose(found, expected, rtol=1e-12)
