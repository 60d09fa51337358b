"""Licence notices inside longer texts, and against a comparison of every stretch of a text."""

import random
import re
import textwrap

import pytest

from wordflow.llm.licence_texts import LICENCE_TEXTS
from wordflow.llm.licences import licence_notices

TEXTS = "doc_id long, text string, line int"


def found(spark, texts, **options):
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    got = licence_notices(spark.createDataFrame(rows, TEXTS), **options).collect()
    return sorted((r.doc_id, r.line, r.last_line, r.licence, round(r.score, 6)) for r in got)


def test_short_notices_and_odd_texts(spark):
    texts = [
        "A story.\nReleased under  the MIT license!\nThe end.",
        "This work is licensed under the\nGNU General Public License, version 3.",
        "Nothing is licensed here.",
        None,
        "",
        "word " * 50_000,
        "This file is released under the MIT License.",
        "the MIT",
    ]
    assert found(spark, texts) == [(0, 2, 2, "MIT", 1.0), (1, 1, 2, "GPL-3.0", 1.0), (6, 1, 1, "MIT", 1.0)]
    assert licence_notices(spark.createDataFrame([], TEXTS)).collect() == []


def test_full_texts_wrapped_inside_a_longer_file(spark):
    names, texts = [], []
    for licence, (full, *_) in LICENCE_TEXTS.items():
        lines = textwrap.wrap(" ".join(full.split()), 60)
        texts.append("Copyright somebody\n\n" + "\n".join(f" * {line}" for line in lines) + "\n\nint main() { return 0; }")
        names.append((licence, 2 + len(lines)))
    assert found(spark, texts) == [(i, 3, last, licence, 1.0) for i, (licence, last) in enumerate(names)]


def test_notices_next_to_each_other_stay_apart(spark):
    mit, bsd = LICENCE_TEXTS["MIT"][0], LICENCE_TEXTS["BSD-2-Clause"][0]
    both = " ".join(mit.split()) + "\n" + " ".join(bsd.split()) + "\nLicensed under CC BY 4.0.\nLicensed under CC BY 4.0."
    # A row that comes twice is searched twice.
    assert found(spark, [both]) == [
        (0, 1, 1, "MIT", 1.0), (0, 2, 2, "BSD-2-Clause", 1.0), (0, 3, 3, "CC-BY-4.0", 1.0), (0, 4, 4, "CC-BY-4.0", 1.0)
    ]
    twice = spark.createDataFrame([(1, "Licensed under the MIT License.", 0)] * 2, TEXTS)
    assert licence_notices(twice).count() == 2


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_replaced_words_score_like_the_best_of_all_stretches(spark, threshold):
    rng = random.Random(3)
    template = [f"term{i}" for i in range(30)]
    texts = []
    for changes in range(12):
        words = list(template)
        for at in rng.sample(range(30), changes):
            words[at] = f"other{at}"
        texts.append(" ".join([f"before{i}" for i in range(40)] + words + [f"after{i}" for i in range(9)]))

    def pairs(words):
        return {*zip(words, words[1:])}

    def best(text):
        words = re.findall(r"\w+", text)
        own = [pairs(words[i : i + 30]) for i in range(len(words) - 29)]
        return max(2 * len(p & pairs(template)) / (len(p) + 29) for p in own)

    want = {i: round(score, 6) for i, score in enumerate(map(best, texts)) if score >= threshold}
    got = found(spark, texts, templates={"made-up": [" ".join(template)]}, threshold=threshold)
    assert {r[0]: r[4] for r in got} == want and 1 < len(want) < 12
