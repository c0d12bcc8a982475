"""Line tables: one row per text line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.functions.text import split_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (column ``value``).

    LF, CR and CRLF end a line; blank lines are kept.
    """
    return spark.read.text(path)


def text_lines(df: DataFrame, text: str | Column = "text",
               keys: list[str] | None = None) -> DataFrame:
    """Cut a text column into lines at CRLF, LF or a lone CR.

    Every piece is a line, empty ones included, so a text with k breaks has
    k + 1 lines; a null text has none. Returns ``keys..., line_no, value`` with
    a 0-based ``line_no``. The cut is a generator inside the scan stage: no
    shuffle, and the line position comes from the text itself, so it is the
    same however the input is partitioned.
    """
    keys = list(keys or [])
    text_col = F.col(text) if isinstance(text, str) else text
    return df.select(*keys, F.posexplode(split_lines(text_col)).alias("line_no", "value"))
