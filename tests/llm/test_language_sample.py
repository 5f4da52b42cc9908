"""The sample that a language model learns from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tributary.llm import language_kernel


def test_a_label_with_many_copies_is_learned(spark):
    word = lambda i, letters: " ".join("".join(random.Random(i * 99 + j).choices(letters, k=5)) for j in range(30))
    rows = [(word(i, letters), label) for i in range(30) for label, letters in (("aa", "abcde"), ("bb", "fghij"))]
    texts = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(300_000).select(F.lit(word(77, "abcde")).alias("text"), F.lit("aa").alias("lang"))
    model = language_kernel.fit_language_model(texts.unionAll(copies), max_samples=20)
    assert model.labels == ["aa", "bb"]
    assert {r["lang_pred"] for r in language_kernel.predict_language(copies.limit(3).withColumn("doc_id", F.lit(1)), model).collect()} == {"aa"}
