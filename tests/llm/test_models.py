"""Language, quality and language-model scores: held-out accuracy and plain recomputation. All texts are made up."""

import math
import random
from collections import Counter

import pytest

from wordflow.llm.language_id import identify_languages, train_language_model
from wordflow.llm.quality import score_quality, train_quality_model
from wordflow.llm.suffix_tree import score_texts

SOUNDS = {"aa": ["ta", "ko", "mi", "ré"], "bb": ["sch", "ung", "ein", "über"]}


def prose(rng, lang, n=40):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string").withColumnRenamed("score", "lang")
    model = train_language_model(frame.where("doc_id < 40"))
    got = identify_languages(frame.where("doc_id >= 40"), model).collect()
    assert len(got) == 40 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? €"), (4, "é"), (5, "ko " * 50_000)], "doc_id long, text string")
    assert [r.lang_pred in SOUNDS for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [False] * 3 + [True] * 2
    untaught = train_language_model(frame.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, untaught).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    noise = [str.upper, lambda t: t.replace(" ", "### "), lambda t: " ".join([t.split()[0]] * 40)]
    rows = [(i, prose(rng, "aa") if i % 3 else rng.choice(noise)(prose(rng, "aa")), int(i % 3 > 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(frame, frame.where("doc_id < 400").select("doc_id", "quality"))
    right = score_quality(frame.where("doc_id >= 400"), model).join(frame, "doc_id").where("(score >= 0.3) = (quality = 1)").count()
    assert right >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd, train_quality_model(frame.limit(0), frame)).count() == 3


@pytest.mark.parametrize("share", [2e-7, 0.01])
def test_base_score_and_tokens_match_counting(spark, monkeypatch, share):
    monkeypatch.setattr("wordflow.llm.suffix_tree.WORD_SHARE", share)
    rng = random.Random(3)
    texts = {i: prose(rng, "aa") for i in range(60)} | {60: None, 61: "", 62: "never seen", 63: "x" * 100_000, 64: " a b\n"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*(t or "").lower().replace(" ", "_").split(), "\n"] for i, t in texts.items()}
    counts = Counter(w for i in range(40) for w in tokens[i])
    total, scale = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = {r.doc_id: r for r in score_texts(frame, frame.where("doc_id < 40")).collect()}
    assert got.keys() == texts.keys()
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / scale) for w in own), rel_tol=1e-6)


def test_unseen_prose_scores_above_random_letters(spark):
    rng = random.Random(4)
    learned = [(i, prose(rng, "aa")) for i in range(200)]
    real = [(1000 + i, prose(rng, "aa")) for i in range(20)]
    noise = [(2000 + i, " ".join("".join(rng.choices("bcdfghjlmnpqrstvwxyz", k=6)) for _ in text.split())) for i, text in real]
    frame = spark.createDataFrame(learned + real + noise, "doc_id long, text string")
    got = {r.doc_id: r.score / r.n_tokens for r in score_texts(frame, frame.where("doc_id < 1000")).collect()}
    assert min(got[i] for i, _ in real) > max(got[i] for i, _ in noise) + 1
