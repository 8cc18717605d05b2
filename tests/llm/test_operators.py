"""Operators for training data against brute force, exact round trips and held-out accuracy.

All texts and conversations written out here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattline.llm import backoff_lm, chat_tree, curriculum, language_codes, merge_dropout, ngram_join, passage_attention, queries
from wattline.llm import quality_ratio, rare_windows, token_files
from wattline.llm.text_arrays import RUN_BYTES, text_runs
from wattline.session import fresh_location
from wattline.sinks.fs import files_under

LONG = " ".join(f"w{k % 997} x{k}" for k in range(9000))
ODD = [None, "", " ", "a", "one two\tthree", "one two three one two three four", "line\nline\n\n line\nline", "É ça — 漢字 😀 #$|",
       "x" * 3000, LONG, LONG, "<|end|> [INST] <\\s> </s>", "a  b   c\r\n"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id and columns whose names the operators use themselves."""
    rows = [(k, text, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, 0, "mine") for k, text in enumerate(ODD)]
    rows += [rows[4], (None, "one two\tthree", None, None, 1, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, key string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_chat_tree_round_trip(spark):
    text = "</s>[INST] <|end|> <\\|text|> ok [/INST] <"
    shared = [("system", "Be brief."), ("user", "Hello")]
    talks = {1: shared + [("assistant", "Hi" + text)], 2: shared + [("assistant", text), ("user", "|x"), ("assistant", "")],
             3: shared, 4: [("user", "Hello")], 5: shared + [("assistant", "Hi" + text)], 6: [("assistant", LONG)]}
    rows = spark.createDataFrame([(c, k, *turn) for c, turns in talks.items() for k, turn in enumerate(turns)] + [(7, None, None, None)],
                                 "conv_id long, turn int, role string, text string")
    file = tokenizer("byte_bpe_50k.json")
    packed = chat_tree.pack_conversations(rows.coalesce(1), file).cache()
    read = {r["conv_id"]: r for r in chat_tree.read_conversations(packed, file).collect()}
    talks[7] = [("", "")]
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == talks
    assert {c: [t for t in r["loss"]] for c, r in read.items()} == {
        c: [text for role, text in turns if role == "assistant" and text] for c, turns in talks.items()}
    for row in packed.collect():
        for turn in row["turns"]:
            before = sum(a["stop"] - a["start"] for a in turn["ancestors"])
            assert row["position_ids"][turn["start"]:turn["stop"]] == list(range(before, before + turn["stop"] - turn["start"]))
    assert chat_tree.pack_conversations(rows.limit(0), file).count() == 0


def test_written_sequences_are_read_in_small_groups(spark):
    rows = spark.range(300).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    packed = chat_tree.pack_conversations(rows.coalesce(1), tokenizer("byte_bpe_50k.json"))
    folder = fresh_location(spark, "sequences")
    chat_tree.write_sequences(packed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(150)))).drop("_copy").coalesce(1), folder)
    part, = files_under(spark, folder, ".parquet")
    written = pq.ParquetFile(part.removeprefix("file:")).metadata
    assert written.num_rows == 150
    assert max(written.row_group(k).num_rows for k in range(written.num_row_groups)) <= chat_tree.ROW_GROUP_SEQUENCES
    assert chat_tree.read_conversations(spark.read.parquet(folder), tokenizer("byte_bpe_50k.json")).count() == 150 * 300


def word_rules(text):
    words, seen, again = WORD.findall(text or ""), set(), 0
    triples, covered = Counter(zip(words, words[1:], words[2:])), set()
    for k in range(len(words) - 2):
        if triples[tuple(words[k:k + 3])] > 1:
            covered |= {k, k + 1, k + 2}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_quality_rules(odd_docs, no_docs):
    found = quality_ratio.with_quality_rules(odd_docs, no_docs).collect()
    assert len(found) == odd_docs.count() and found[0]["key"] == "mine"
    for r in found:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == word_rules(r["text"])
        assert r["kept"] == (r["n_words"] >= 50 and 2 * r["n_repeat_words"] <= r["n_words"])
    assert quality_ratio.with_quality_rules(no_docs, no_docs).count() == 0


def test_packed_integers():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


def test_token_files(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    folder = fresh_location(spark, "token-test")
    token_files.write_tokens(odd_docs, folder, file, 2)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:k]) for k in range(len(rows))]
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda x: (x is not None, x))
    texts = {**dict(enumerate(ODD)), None: "one two\tthree"}
    for r in rows:
        expected = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
    empty = fresh_location(spark, "token-test")
    token_files.write_tokens(no_docs, empty, file, 2)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_token_ids_are_the_library_s():
    from tokenizers import Tokenizer

    file, rng = tokenizer("word_bpe_49k.json"), random.Random(11)
    library, encoder = Tokenizer.from_file(file), token_files._Encoder(file)
    bits = ["İ.", "İ", "I", "ß", "é", "e\u0301", "\u0301", ".", ",", "'s", "'S", "’", " ", " ", "\t", "\n", "\x01", "\x0b", "\u00a0", "\u2028", "\x1c", "\x85",
            "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>.", "<|", "ABC", "Don't.", "12.", "3", "漢字", "😀", "ς", "Σ", "K", "ﬁ", "a.", "Word,", "-", "\x00"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(1, 0xD7FF), rng.randint(32, 126)])) for _ in range(30)) for _ in range(2000)]
    for run in text_runs(pa.array(texts), 5000):
        ids, bounds = encoder.encode(run, 2)
        for k in range(len(bounds) - 1):
            text = texts[run.first + k]
            assert ids[bounds[k]:bounds[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_languages(spark, sf01, odd_docs, no_docs):
    found = queries.document_languages(spark, sf01).filter("held_out").join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language_codes.learn_languages(odd_docs)
    rows = language_codes.with_language(odd_docs, model).collect()
    assert {r["lang_pred"] for r in rows if not r["text"] or r["text"].isspace()} == {"und"} and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in language_codes.with_language(odd_docs, language_codes.learn_languages(no_docs)).collect()} == {"und"}
    for n in range(2, 40):
        code = language_codes.codewords(n)
        assert len({tuple(row) for row in code.tolist()}) == n


def test_fingerprints(spark, sf01, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    ranks = rare_windows.entropy_ranks(docs)
    changed = F.concat(F.lit("A new first sentence. "), "text")
    rows = docs.filter("length(text) > 1000").select(
        rare_windows.fingerprint(F.col("text"), ranks).alias("a"), rare_windows.fingerprint(changed, ranks).alias("b"))
    assert rows.agg(F.avg(rare_windows.likeness("a", "b"))).first()[0] > 0.9
    prints = [r[0] for r in odd_docs.orderBy("doc_id").select(rare_windows.fingerprint(F.col("text"), ranks)).collect()]
    assert prints.count("") == 2 and prints[11] == prints[12] != ""
    assert (rare_windows.entropy_ranks(no_docs) >= 0).all()
    data = np.frombuffer(LONG.encode()[:500], np.uint8)
    exact = [sum(n * math.log2(n) for n in Counter(data[k:k + 64].tolist()).values()) for k in range(437)]
    assert abs(rare_windows.entropy_levels(data) - np.array(exact) / 384 * 1023).max() <= 1.01


def test_near_duplicates_against_all_pairs(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(
        odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select(F.col("doc_id") + 10_000, "text"))
    words = {r["doc_id"]: WORD.findall(r["text"] or "") for r in docs.collect()}
    sets = {d: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for d, w in words.items() if w}
    links = {d: sum(e != d and len(s & t) >= 0.8 * len(s | t) for e, t in sets.items()) for d, s in sets.items()}
    found = ngram_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == {d: links.get(d, 0) for d in words}
    assert len({r["group_id"] for r in found}) == sum(r["first"] for r in found)
    assert ngram_join.near_duplicates(odd_docs).count() == odd_docs.count()
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_merge_dropout(spark, odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    plain = merge_dropout.encode(F.col("text"), F.col("doc_id"), file, dropout=0.0)
    varied = merge_dropout.encode(F.col("text"), F.col("doc_id"), file, seed=3, dropout=0.3)
    rows = odd_docs.select("doc_id", "text", plain.alias("plain"), varied.alias("varied")).withColumn(
        "back", merge_dropout.decode(F.col("varied"), file)).collect()
    for r in rows:
        assert r["plain"] == library.encode(r["text"] or "") and r["back"] == (r["text"] or "")
    one, other = (next(r["varied"] for r in rows if r["doc_id"] == k) for k in (9, 10))
    assert one != other  # equal texts of two documents
    assert no_docs.select(varied).count() == 0


def test_language_model(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("training", F.col("doc_id") % 3 != 1)
    lower = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]
    learnt = [lower(r["text"]) for r in docs.filter("training").collect()]
    counts = Counter(w for text in learnt for w in text)
    pairs = Counter(p for text in learnt for p in zip(["start", *text], text))
    contexts = Counter(p for text in learnt for p in ["start", *text[:-1]])
    total, different = sum(counts.values()), len(counts)
    rows = backoff_lm.score_documents(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = lower(ODD[r["doc_id"]] if r["doc_id"] is not None else "one two\tthree")
        base = [(counts[w] + 0.5) / (total + 0.5 * (different + 1)) for w in text]
        score = 0.0
        for before, word, chance in zip(["start", *text], text, base):
            share = 0.5 * contexts[before] / (contexts[before] + 1)
            score += math.log10(share * pairs[before, word] / max(contexts[before], 1) + (1 - share) * chance)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(text), sum(counts[w] > 0 for w in text), total)
        assert math.isclose(r["base_score"], sum(map(math.log10, base)), rel_tol=1e-9) and math.isclose(r["score"], score, rel_tol=1e-9)
    assert backoff_lm.score_documents(no_docs.withColumn("training", F.lit(True))).count() == 0


def test_counts_above_32_bits():
    keys, counts = np.array([5, 9], np.uint64).tobytes(), np.array([3_000_000_000, 1], np.uint32).tobytes()
    asked = pa.table({"block": pa.array([0, 1], pa.int32()), "part": pa.array([0, 0], pa.int32()), "keys": [keys] * 2, "counts": [counts] * 2})
    for packed in backoff_lm._add_up(asked)["counts"].to_pylist():
        assert backoff_lm._unpack(packed).tolist() == [6_000_000_000, 2]


def test_source_mix(spark, odd, no_docs):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", curriculum.word_count(F.col("text")).alias("size"))
    rows = curriculum.with_mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, largest, taken = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["taken"] <= 2 * r["size"] and all(0 <= x <= 1 for x in r["positions"])
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    targets, rest = {}, 1.5 * sum(sizes.values())
    while True:  # sources at their limit leave, the rest is shared anew
        level = rest / max(sum(w for s, w in weights.items() if s not in targets), 1)
        full = [s for s in order if s not in targets and level * weights[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            rest -= targets[s]
    for r in rows:
        target = targets.get(r["source"], level * weights[r["source"]])
        assert math.isclose(r["target"], target, rel_tol=1e-9) and abs(taken[r["source"]] - target) <= largest[r["source"]]
    assert curriculum.in_training_order(curriculum.with_mix(no_docs.withColumn("size", F.lit(1)))).count() == 0


def test_quality_classifier(spark, sf01, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = queries.document_quality(spark, sf01).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    model = passage_attention.learn_quality(no_docs, labels)
    assert {r["score"] for r in passage_attention.with_quality(odd_docs, model).collect()} == {0.5}
    assert passage_attention.with_quality(no_docs, model).count() == 0


def test_passages_of_long_texts():
    text = LONG * 6
    (run,) = text_runs(pa.array([text]))
    passages, firsts = passage_attention.encode_passages(run)
    alone = [text[k:k + 1024] for k in range(0, len(text), 1024)]
    assert len(run.bytes) > 2 * RUN_BYTES and firsts.tolist() == [0, len(alone)]
    each = np.concatenate([passage_attention.encode_passages(r)[0] for r in text_runs(pa.array(alone))])
    assert np.array_equal(passages, each)
    model = passage_attention.PassageAttention()
    model.weights["classify"] = np.linspace(-1, 1, 24)
    assert np.allclose(model.predict_run(run), model.predict(passages, firsts), rtol=1e-12)


def test_attention_gradients():
    draw = np.random.default_rng(0)
    model, passages, firsts = passage_attention.PassageAttention(3, 2), draw.random((5, passage_attention.FEATURES)), np.array([0, 2, 5])
    model.weights["classify"] = draw.normal(size=3)
    labels = np.array([1.0, 0.0])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, p := model.predict(passages, firsts), 1 - p)))
    slopes = model._gradients(passages, firsts, labels)
    for name, slope in slopes.items():
        weights = model.weights[name].reshape(-1)
        before, weights[0] = weights[0], weights[0] + 1e-6
        up = loss()
        weights[0] = before - 1e-6
        assert abs((up - loss()) / 2e-6 - slope.reshape(-1)[0]) < 1e-6
        weights[0] = before
