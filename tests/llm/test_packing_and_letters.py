"""Packing by configurations, special tokens in any case, and texts without letters; rows are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rxpulse.llm import language_id, packing, tokens


@pytest.mark.parametrize("pieces", [2_000, 500_000])
def test_configurations_place_nearly_all_pieces(monkeypatch, pieces):
    r = np.random.default_rng(3)
    histogram = Counter(np.clip(r.gamma(1.5, 250, pieces), 1, 2048).astype(int).tolist())
    rest = []
    plain = packing.best_fit
    monkeypatch.setattr(packing, "best_fit", lambda left, capacity: rest.extend(plain(left, capacity)) or rest)
    plan = packing.solve(histogram, 2048)
    placed = Counter()
    for found, times in plan:
        assert times > 0 and sum(k * n for k, n in found.items()) <= 2048
        for k, n in found.items():
            placed[k] += n * times
    assert placed == histogram
    sequences = sum(times for _, times in plan)
    assert sequences <= 1.002 * sum(k * n for k, n in histogram.items()) / 2048 + 1
    assert sum(times for _, times in rest) <= 0.1 * sequences


@pytest.mark.parametrize("lengths", [[], [5], [1025] * 7, [2048, 2048, 1], [700, 700, 700, 600, 48]])
def test_small_histograms_are_packed_whole(lengths):
    plan = packing.solve(Counter(lengths), 2048)
    assert sorted(k for found, times in plan for k, n in found.items() for _ in range(n * times)) == sorted(lengths)


def test_special_tokens_count_in_their_own_case_only():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.WORD_VOCABULARY)
    library = Tokenizer.from_file(path)
    r = random.Random(1)
    texts = ["<|ENDOFTEXT|>", "a <|endoftext|> B", "x<|EndOfText|>y Été", "<|", "Plain, text. here"] + [
        " ".join(r.choice(["<|endoftext|>", "<|STARTOFTEXT|>", "Word.", "été,", "日本"]) for _ in range(9)) for _ in range(20)]
    got = tokens.WordTokenizer(path).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_signs_are_no_letters(spark):
    rows = [(i, f"{w} {w}s and {w}", lang) for i, (w, lang) in enumerate([("the", "en"), ("une", "fr")] * 20)]
    rows += [(None, "no number", "en"), (None, "sans nom", "fr")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["½", "² ① Ⅷ", "", None, "12 !", "½ the thes"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(language_id.language("text", model)["lang_pred"]).collect()
    assert [r[0] for r in got] == ["und"] * 5 + ["en"]


def test_pipeline_stages_keep_columns_and_tokens(spark):
    rows = [(i, " ".join(f"word{i} number{k}," for k in range(9 * i)), "ab"[i % 2], 70 + i, "mine") for i in range(1, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long, _position string")
    mixed = corpus_pipeline.mix_sources(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "")
    assert {tuple(r) for r in mixed.collect()} == set(rows)
    library = Tokenizer.from_file(tokens.default_tokenizer())
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    whole = {i: np.concatenate([np.frombuffer(r["ids"], "<u2") for r in sorted(packed, key=lambda r: r["piece"]) if r["doc_id"] == i])
             for i, *_ in rows}
    assert {i: w.tolist() for i, w in whole.items()} == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t, *_ in rows}
