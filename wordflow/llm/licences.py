"""Licence notices in documents, by the overlap of word pairs with known notices.

A text is normalised to its words in lower case. Every stretch of it that could be a notice
is compared with a licence template by the Dice coefficient of their distinct word pairs:
twice the number of pairs in common over the number of pairs in both. Line ends don't
matter, so a notice is found when wrapped, inside a longer line or inside a longer text.

A stretch that reaches the threshold holds most of the template's pairs, and hence at least
one of any choice of pairs that is larger than the rest. So only the most telling pairs of
each template are looked for, and where one stands, the template is laid over the text.
Stretches cut too short by the text's ends to reach the threshold are not compared.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Window, functions as F

from wordflow.llm.licence_texts import LICENCE_TEXTS

THRESHOLD = 0.8


def plain_words(text: Column) -> Column:
    """Words of a text in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.slice(pairs, F.lit(1), F.size(after))


def _template(licence: str, text: str) -> dict:
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return {"licence": licence, "length": len(pairs), "pairs": list(dict.fromkeys(pairs)), "all": pairs}


def telling_pairs(template: dict, threshold: float) -> dict[str, int]:
    """Pairs of which every stretch that reaches the threshold holds at least one, and their places.

    With d distinct pairs, a stretch shares at least ``threshold / (2 - threshold) * d`` of them,
    so one more than the rest is enough. Pairs that stand once in the template are taken first, then long ones.
    """
    counts = Counter(template["all"])
    most_missing = math.floor(len(counts) * (1 - threshold / (2 - threshold)) + 1e-9)
    chosen = sorted(counts, key=lambda pair: (counts[pair], -len(pair), pair))[: most_missing + 1]
    return {pair: template["all"].index(pair) for pair in chosen}


def licence_notices(documents: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Licence notices found in ``text``: one row per document and place.

    Returns ``doc_id``, ``line`` and ``last_line`` (from 1) of the notice, ``licence`` and
    ``score``, the Dice coefficient with the template that fits best, ``threshold`` at least. A notice
    that begins in the first half of another one counts as the same place; there the best score
    wins, then the longer template, then the first name. Null and empty texts have none, and
    rows that share a ``doc_id`` are searched apart.
    """
    known = [_template(licence, text) for licence, texts in (templates or LICENCE_TEXTS).items() for text in texts]
    known = [template for template in known if template["pairs"]]
    anchors = defaultdict(list)
    for number, template in enumerate(known):
        for pair, place in telling_pairs(template, threshold).items():
            anchors[pair].append({"template": number, "place": place})
    if not anchors:
        raise ValueError("templates must hold at least two words")
    # As JSON, which Spark turns into one constant; single values would make the plan very long.
    telling = F.from_json(F.lit(json.dumps(anchors)), "map<string, array<struct<template: int, place: int>>>")
    kept = [{name: template[name] for name in ("licence", "length", "pairs")} for template in known]
    templates_ = F.from_json(F.lit(json.dumps(kept)), "array<struct<licence: string, length: int, pairs: array<string>>>")

    def once(name: str, value: Column) -> Column:
        # Exploded from an array of one, so that the value isn't worked out anew at each use.
        return F.explode(F.array(value)).alias(name)

    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    pairs = texts.select("*", once("words", plain_words(F.col("text")))).select("doc_id", "text", once("pairs", word_pairs(F.col("words"))))
    places = F.transform("pairs", lambda pair, at: F.when(pair.isin(*anchors), at))
    found = pairs.select("*", once("places", F.filter(places, lambda at: at.isNotNull()))).where(F.size("places") > 0)

    def starts(at: Column) -> Column:
        return F.transform(F.element_at(telling, F.get("pairs", at)), lambda a: F.struct(a["template"].alias("template"), (at - a["place"]).alias("start")))

    def compared(laid: Column) -> Column:
        template = F.get(templates_, laid["template"])
        first = F.greatest(laid["start"], F.lit(0))
        end = F.least(laid["start"] + template["length"], F.size("pairs"))
        own = F.slice("pairs", first + 1, end - first)
        score = 2 * F.size(F.array_intersect(own, template["pairs"])) / (F.size(F.array_distinct(own)) + F.size(template["pairs"]))
        # The stretch has at most end - first distinct pairs.
        enough = end - first >= F.size(template["pairs"]) * threshold / (2 - threshold)
        return F.struct(first.alias("first"), end.alias("end"), template["licence"].alias("licence"), F.when(enough, score).alias("score"))

    laid = found.select("*", once("laid", F.array_distinct(F.flatten(F.transform("places", starts)))))
    notices = laid.select("doc_id", "text", once("notices", F.filter(F.transform("laid", compared), lambda n: n["score"] >= threshold)))
    numbers = F.transform(F.split("text", "\n"), lambda line, i: F.array_repeat(i + 1, F.size(plain_words(line))))
    lined = notices.where(F.size("notices") > 0).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "notices", once("line_of", F.flatten(numbers))
    )
    with_lines = F.transform(
        "notices", lambda n: F.struct(n.alias("at"), F.get("line_of", n["first"]).alias("line"), F.get("line_of", n["end"]).alias("last_line"))
    )
    rows = lined.select("doc_id", "row", F.inline(with_lines)).select("doc_id", "row", "at.*", "line", "last_line")

    in_order = Window.partitionBy("row").orderBy("first", "end", "licence")
    earlier_half = F.max((F.col("first") + F.col("end")) / 2).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") >= earlier_half, F.lit(True)).cast("int")
    numbered = rows.withColumn("begins", begins).withColumn("place", F.sum("begins").over(in_order))
    best = F.min(F.struct((-F.col("score")).alias("rank"), (F.col("first") - F.col("end")).alias("length"), "licence", "line", "last_line"))
    return (
        numbered.groupBy("row", "place")
        .agg(F.first("doc_id").alias("doc_id"), best.alias("best"))
        .select("doc_id", "best.line", "best.last_line", "best.licence", (-F.col("best.rank")).alias("score"))
    )
