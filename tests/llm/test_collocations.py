import random
import re
from collections import Counter, defaultdict

import pytest

from wordflow.llm.collocations import collocations, count_phrases


def brute_force(documents: list[tuple], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i:j]
            for p, more in candidates.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * more >= 80 * f[p[i:j]]
        }
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_texts() -> list[tuple]:
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["New", "york", "état", "a", "a"]
    fixed = ["in the long run we all agree", "New York city hall", "a a a a a", "état de l'art"]
    texts = [(None, "en"), ("", "en"), ("...\n\t !", None), ("word", "xx")]
    for i in range(240):
        picked = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words[: 5 + i % 40]) for _ in range(30)]
        texts.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for w in picked), ["en", "fr", None][i % 3]))
    return texts


@pytest.mark.parametrize(("top", "least", "frontier"), [(2000, 5, 4), (15, 3, 1), (6, 12, 2)])
def test_phrases_match_brute_force_however_narrow_the_frontier(spark, top, least, frontier):
    texts = made_up_texts()
    rows = [(text, lang, 1) for text, lang in texts]
    found = collocations(spark.createDataFrame(rows, "text string, lang string, n int"), top, least, frontier)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(texts, top, least)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counts_go_to_the_shuffle_once_and_tell_words_of_any_length_apart(spark, capsys):
    words = ["é" * n + last for n in (0, 1, 3, 4, 7, 8, 15, 16, 17, 40) for last in "ab"]
    texts = spark.createDataFrame([(" ".join(words[i:]), "en") for i in range(len(words))], "text string, lang string")
    counted = count_phrases(texts.select("lang", "text"), 1)
    counted.explain()
    steps = capsys.readouterr().out.splitlines()
    assert "Exchange hashpartitioning(w1" in steps[next(i for i, step in enumerate(steps) if "MapInArrow" in step) - 1]
    assert sorted(r.n for r in counted.collect()) == list(range(1, len(words) + 1))
