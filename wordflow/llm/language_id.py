"""Language identification by multinomial naive Bayes over hashed character n-grams.

Runs of one to three characters are hashed into a fixed number of buckets. Training
counts the buckets per language where the texts lie and adds the counts up in Spark;
the model is a matrix of log probabilities, languages by buckets, small enough to go
to every task. A text's score per language is the sum of the matrix entries of its
n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wordflow.llm.textarrays import BYTE_CODES, LOWER, parts, text_bytes

BUCKET_BITS = 14
LONGEST = 3
UNDETERMINED = "und"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three characters: the bucket of every run, and each row's range of runs."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    codes = BYTE_CODES[LOWER[data[leads]]]
    for k in (1, 2, 3):  # the other bytes of characters outside ASCII
        at = np.minimum(leads + k, len(data) - 1)
        more = np.flatnonzero((leads + k < len(data)) & (data[at] & 0xC0 == 0x80) & (data[leads] >= (0, 0xC0, 0xE0, 0xF0)[k]))
        codes[more] = codes[more] * _STEP + BYTE_CODES[data[at[more]]]
    first = np.searchsorted(leads, offsets)
    runs = codes
    for n in range(1, LONGEST + 1):
        if n > 1:
            runs = runs[:-1] * _STEP + codes[n - 1 :] if len(runs) else runs
        buckets = ((runs ^ (runs >> np.uint64(29))) * _STEP >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        ends = np.maximum(first[1:] - (n - 1), first[:-1])
        yield buckets, np.stack([first[:-1], ends])


@dataclass
class LanguageModel:
    """Languages in code-point order and their log probabilities: prior, and one per bucket."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each row."""
        totals = np.tile(self.prior, (len(offsets) - 1, 1))
        for buckets, (starts, ends) in gram_buckets(data, offsets):
            sums = np.zeros(len(buckets) + 1)
            for i, weights in enumerate(self.weights):
                np.cumsum(weights[buckets], out=sums[1:])
                totals[:, i] += sums[ends] - sums[starts]
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``lang`` and ``text``; rows where either is null are left out.

    What reaches the driver is one count per language and bucket.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for part in parts(batches):
            rows = part.column(0).to_numpy(zero_copy_only=False)
            for lang in set(rows):
                own = part.filter(pa.array(rows == lang))
                data, offsets = text_bytes(own.column(1))
                total = seen.setdefault(lang, np.zeros(1 + (1 << BUCKET_BITS), dtype=np.int64))
                total[-1] += own.num_rows
                for buckets, (starts, ends) in gram_buckets(data, offsets) if len(data) else ():
                    inside = np.zeros(len(buckets) + 1, dtype=np.int8)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    total[:-1] += np.bincount(buckets[np.cumsum(inside[:-1]) > 0], minlength=1 << BUCKET_BITS)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": total[used]})

    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    summed = rows.mapInArrow(counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toPandas()
    languages = sorted(set(table["lang"]))
    grams = np.zeros((len(languages), 1 + (1 << BUCKET_BITS)))
    grams[[languages.index(x) for x in table["lang"]], table["bucket"].astype(int)] = table["n"]
    texts, grams = grams[:, -1], grams[:, :-1] + 0.5
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(grams / grams.sum(axis=1, keepdims=True)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every row; ``text`` alone decides.

    Texts that are null or have no letter get ``und`` and score 0, as does every text
    if the model has learned no language. Equal probabilities go to the language that
    comes first in code-point order. Existing columns of these two names are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in parts(batches):
                column = part.column(part.schema.get_field_index("text"))
                data, offsets = text_bytes(column)
                letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
                written = letters[offsets[1:]] > letters[offsets[:-1]]
                for i in np.flatnonzero(~written & (offsets[1:] > offsets[:-1])):
                    written[i] = any(c.isalpha() for c in column[int(i)].as_py())
                names, scores = np.full(len(written), UNDETERMINED, dtype=object), np.zeros(len(written))
                if written.any() and model.languages:
                    chances = model.probabilities(data, offsets)
                    names[written] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)][written]
                    scores[written] = chances.max(axis=1)[written]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*part.schema.names, "lang_pred", "score"]
                )

    rows = documents.drop("lang_pred", "score")
    schema = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(predict, schema)
