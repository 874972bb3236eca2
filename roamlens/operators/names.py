"""Cleaning catalogue names and flagging names shared by several destinations.

Unicode normalization (NFC) has no built-in SQL function, so a small
vectorized pandas function does the per-name text work; grouping and
counting stay in Spark.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks that run it, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _clean(name):
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split())


@F.pandas_udf(T.StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """NFC form with outer white space removed and inner runs collapsed to one space."""
    return names.map(_clean, na_action="ignore")


@F.pandas_udf(T.StringType())
def name_key(clean: pd.Series) -> pd.Series:
    """Unicode lower case of a cleaned name, for comparisons; lower-casing can take letters apart, so NFC again."""
    return clean.map(lambda name: unicodedata.normalize("NFC", name.lower()), na_action="ignore")


def normalize_destination_names(destinations: DataFrame) -> DataFrame:
    """Per destination: cleaned name, comparison key and how many destinations share the key."""
    cleaned = destinations.select("dest_id", clean_name("name").alias("name_clean")).withColumn(
        "name_key", name_key("name_clean")
    )
    counts = (
        cleaned.filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("dup_count"))
    )
    return cleaned.join(counts, "name_key", "left").select(
        "dest_id", "name_clean", "name_key", F.coalesce("dup_count", F.lit(0)).cast("long").alias("dup_count")
    )
