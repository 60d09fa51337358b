"""Word vectors learned from the contexts words occur in, with Spark ML Word2Vec."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from wordflow.operators.wordcount import non_empty_words


def word_vectors(
    lines: DataFrame,
    vector_size: int = 50,
    window: int = 5,
    min_count: int = 1,
    iterations: int = 1,
    seed: int = 42,
    value: str = "value",
) -> DataFrame:
    """A vector for every non-empty cleaned word: ``word, vector`` (array<double>).

    Each line is one sentence of its non-empty cleaned words, in order,
    however long. Training is distributed over the input partitions. Word2Vec keeps
    its vocabulary (words seen at least ``min_count`` times) and the vector
    table on the driver and broadcasts them, so their size is vocabulary times
    ``vector_size``.
    """
    sentences = lines.select(non_empty_words(value).alias("words")).where(F.size("words") > 0)
    parts = max(1, sentences.rdd.getNumPartitions())
    model = Word2Vec(
        vectorSize=vector_size,
        windowSize=window,
        maxSentenceLength=2**31 - 1,
        minCount=min_count,
        maxIter=iterations,
        seed=seed,
        numPartitions=parts,
        inputCol="words",
        outputCol="vec",
    ).fit(sentences)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))
