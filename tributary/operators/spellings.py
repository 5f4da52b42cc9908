"""One spelling for category values that differ only in case, blanks or accents."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import presets

_COMBINING = re.compile("[̀-ͯ]")


def fold_spelling(text: str) -> str:
    """What spellings of one value have in common: no accents, upper case, single blanks."""
    return " ".join(_COMBINING.sub("", unicodedata.normalize("NFKD", text)).upper().split())


def merge_spellings(rows: DataFrame, columns: Sequence[str] = presets.CATEGORICAL_FEATURES) -> DataFrame:
    """(column_name, spelling, merged_spelling, n_rows) for every distinct non-null value.

    The merged spelling is the most frequent of those that fold to the same
    text, the first in code-point order on ties.  Only distinct values are folded.
    """
    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(fold_spelling)

    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns)))
    counted = (rows.select(pairs.alias("p")).select("p.*").where(F.col("spelling").isNotNull())
               .groupBy("column_name", "spelling").agg(F.count("*").alias("n_rows")).withColumn("folded", fold("spelling")))
    best = counted.groupBy("column_name", "folded").agg(
        F.min_by("spelling", F.struct(-F.col("n_rows"), "spelling")).alias("merged_spelling"))
    return counted.join(best, ["column_name", "folded"]).select("column_name", "spelling", "merged_spelling", "n_rows")
