"""Operators against plain Python versions of what they compute.  All texts and conversations here are made up."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np

from wattline.llm import chat_tree, curriculum, language_codes, quality_ratio

TEXTS = [None, "", "abc", "The quick brown fox jumps. " * 5, "Lorem ipsum dolor sit amet é ß " * 9, "zzzz zzzz 漢字 " * 20, "The brown dog sleeps, the fox jumps."]


def buckets(text: str | None, n: int, bits: int) -> list[int]:
    """Multiplicative hashes of the byte n-grams of a text."""
    data = (text or "").encode()
    return [(int.from_bytes(data[k:k + n], "big") * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - bits) for k in range(len(data) - n + 1)]


def test_quality_ratio(spark):
    trusted = [TEXTS[3]] * 400 + [TEXTS[6]]
    grams = lambda text: buckets(text, quality_ratio.NGRAM_BYTES, quality_ratio.BUCKET_BITS)
    corpus, good = Counter(g for t in TEXTS for g in grams(t)), Counter(g for t in trusted for g in grams(t))
    size, prior = sum(corpus.values()) + 0.5 * 2**quality_ratio.BUCKET_BITS, quality_ratio.PRIOR_NGRAMS
    raw = lambda g: (corpus[g] + 0.5) / size
    ratio = lambda g: math.log((good[g] + prior * raw(g)) / (sum(good.values()) + prior) / raw(g))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id int, text string").repartition(2)
    found = quality_ratio.with_quality_rules(docs, spark.createDataFrame([(t,) for t in trusted], "text string")).collect()
    for row in found:
        held = grams(row.text)
        assert math.isclose(row.log_ratio, sum(map(ratio, held)) / (len(held) + quality_ratio.PRIOR_LENGTH), rel_tol=1e-9, abs_tol=1e-12)
        assert row.kept == (not row.base_failed and row.log_ratio >= quality_ratio.THRESHOLD)
    ratios = {row.doc_id: row.log_ratio for row in found}
    assert ratios[3] > 0.5 > 0 > ratios[5]


def test_languages_decode_to_the_nearest_codeword(spark):
    labelled = [(TEXTS[3], "en"), (TEXTS[6], "en"), (TEXTS[4], "la"), (TEXTS[5], "zh"), ("der die das und ist ein", "de"), (None, "de"), ("x", None)]
    model = language_codes.learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["de", "en", "la", "zh"]
    rows = language_codes.with_language(spark.createDataFrame([(t,) for t in [*TEXTS, "Das ist ein Fuchs"]], "text string"), model).collect()
    for row in rows:
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0.0, True)
            continue
        held = buckets(row.text.lower(), language_codes.NGRAM_BYTES, language_codes.BUCKET_BITS)
        margins = [sum(model.odds[g][bit] for g in held) / (1 + len(held) / language_codes.FULL_EVIDENCE) for bit in range(model.code.shape[1])]
        losses = [sum(w * math.log1p(math.exp(-m * c)) for w, m, c in zip(model.weights, margins, word)) for word in model.code]
        best = min(range(len(losses)), key=losses.__getitem__)
        assert row.lang_pred == model.languages[best]
        assert math.isclose(row.score, 1 / sum(math.exp(losses[best] - x) for x in losses), rel_tol=1e-9)


def test_shared_turns_are_emitted_once(spark):
    rng = random.Random(3)
    talks = {c: [(("user", "assistant")[k % 2], rng.choice(["Yes.", "No.", "Why?"])) for k in range(rng.randint(1, 6))] for c in range(200)}
    rows = spark.createDataFrame([(c, k, *turn) for c, turns in talks.items() for k, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")
    packed = chat_tree.pack_conversations(rows.coalesce(1), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    different = {tuple(turns[:k + 1]) for turns in talks.values() for k in range(len(turns))}
    assert len(packed) == 1 and len(packed[0].turns) == len(different) < sum(map(len, talks.values()))


def test_positions_follow_the_schedules(spark):
    rng = random.Random(4)
    docs = [(k, rng.choice(["a", "b", "c", None]), rng.randint(0, 50)) for k in range(600)]
    copies, targets = defaultdict(list), {}
    for row in curriculum.with_mix(spark.createDataFrame(docs, "doc_id long, source string, size long")).collect():
        copies[row.source] += [(at, row.size) for at in row.positions if row.size]
        targets[row.source] = row.target
    for k, source in enumerate(["a", "b", "c", None]):
        start, end = curriculum.SCHEDULES[k % 3]
        done = 0
        for at, size in sorted(copies[source]):
            # Words delivered by then, against the integral of the source's weight.
            share = (done + size / 2) / targets[source]
            assert np.isclose((start * at + (end - start) * at**2 / 2) / ((start + end) / 2), share, atol=1e-9)
            done += size
