"""Raw census record files: one row per physical line (``line_id, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.sources.tables import read_table

# The 15 fields of a census record line, in file order.
CENSUS_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "income",
]

# The six numeric fields, in file order (also their feature-vector order).
CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

# The eight categorical fields, in file order (also their feature-vector order).
CENSUS_CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship",
                      "race", "sex", "native_country"]

# The class label field.
CENSUS_LABEL = "income"


def census_lines(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Raw lines of ``census_<split>`` tables as ``split, line_id, value``."""
    frames = [read_table(spark, data_dir, f"census_{s}").select(F.lit(s).alias("split"), "line_id", "value")
              for s in splits]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
