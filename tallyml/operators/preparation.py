"""Model-ready records: clean, encode with train-fitted codes, quarantine the rest."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators.features import MAX_CLASSES, CategoryEncoder, LabelEncoder, fitted_vocabulary
from tallyml.operators.records import clean_records, parse_records, status_of_pieces


class RecordPreparation:
    """Parse, clean and encode raw record lines with codes fitted on train lines.

    Fitting happens in the constructor: one aggregation over the training
    lines only gives the category vocabularies and the classes.
    ``prepare`` then works on any lines (a batch or a stream) with those
    fixed codes: it is a pure projection and filter, so it never shuffles.
    """

    def __init__(self, train_lines: DataFrame | None, fields: list[str], numeric: list[str],
                 categorical: list[str], label: str, keys: list[str] | None = None,
                 value: str = "value", vocabulary: dict[str, list[str]] | None = None):
        self.fields, self.numeric, self.categorical, self.label = fields, numeric, categorical, label
        self.keys = list(keys or [])
        self.value = value
        # One aggregation over the training lines fits the categories and the classes.
        vocab = vocabulary or fitted_vocabulary(self.clean(train_lines), categorical + [label])
        if len(vocab[label]) > MAX_CLASSES:
            raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
        self.vocabulary = vocab
        self.categories = CategoryEncoder({f: vocab[f] for f in categorical})
        self.classes = LabelEncoder(label, vocab[label])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted codes and the record layout to the new folder ``path``."""
        layout = {"fields": self.fields, "numeric": self.numeric, "categorical": self.categorical,
                  "label": self.label, "keys": self.keys, "value": self.value}
        spark.createDataFrame([(json.dumps(layout),)], "layout string").write.parquet(f"{path}/layout")
        codes = [(f, i, v) for f, values in self.vocabulary.items() for i, v in enumerate(values)]
        spark.createDataFrame(codes, "field string, code int, value string").write.parquet(f"{path}/codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RecordPreparation":
        """The preparation saved at ``path``, without a look at training data."""
        layout = json.loads(spark.read.parquet(f"{path}/layout").first()["layout"])
        vocabulary: dict[str, list[str]] = {f: [] for f in layout["categorical"] + [layout["label"]]}
        for r in spark.read.parquet(f"{path}/codes").orderBy("field", "code").collect():
            vocabulary[r["field"]].append(r["value"])
        return cls(None, vocabulary=vocabulary, **layout)

    def clean(self, lines: DataFrame, keep_text: bool = False) -> DataFrame:
        """Typed records (see :func:`clean_records`), optionally with the raw text."""
        keys = self.keys + ([self.value] if keep_text else [])
        parsed = parse_records(lines, self.fields, self.value, keys)
        return clean_records(parsed, self.fields, self.numeric, self.label)

    def encode(self, cleaned: DataFrame) -> DataFrame:
        """Codes for the categorical fields and ``label``; all rows kept."""
        coded = self.categories.transform(cleaned)
        return coded.withColumn("label", self.classes.code(self.label))

    def _usable(self, labelled: bool = True) -> F.Column:
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in self.numeric + ["label"] * labelled])

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Model-ready rows: ``keys..., numeric..., categorical codes..., label``.

        Only rows whose numeric fields and label are all non-null are kept.
        """
        encoded = self.encode(self.clean(lines))
        return encoded.where(self._usable()).select(*self.keys, *self.numeric, *self.categorical, "label")

    def encode_all(self, lines: DataFrame, labelled: bool = True) -> DataFrame:
        """Every record line in one pass: the model columns plus ``reason`` and ``value``.

        ``reason`` is NULL for a model-ready row; otherwise it is the line's
        first defect (``short``, ``bad_number``, ``bad_label``) or, for a
        well-formed line, ``missing_value`` (a ``?`` in a numeric field or the
        label), and ``value`` keeps the raw line. The line is split once and
        the reason is read from those pieces. Without ``labelled`` the label
        may be missing or wrong, and ``value`` is kept for every line.
        """
        parsed = parse_records(lines, self.fields, self.value, self.keys + [self.value], keep_pieces=True)
        encoded = self.encode(clean_records(parsed, self.fields, self.numeric, self.label))
        status = status_of_pieces(F.col("_t"), F.col("_p"), [self.fields.index(c) for c in self.numeric],
                                  self.fields.index(self.label), self.classes.classes if labelled else None, len(self.fields), allow_long=True)
        usable = self._usable(labelled)
        reason = F.when(~usable, F.when(status == "ok", F.lit("missing_value")).otherwise(status))
        return encoded.select(*self.keys, *self.numeric, *self.categorical, "label", reason.alias("reason"),
                              F.when(~usable | (not labelled), F.col(self.value)).alias(self.value))

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Record lines that :meth:`prepare` leaves out: ``keys..., reason, value``."""
        return self.encode_all(lines).where(F.col("reason").isNotNull()).select(*self.keys, "reason", self.value)

    def feature_columns(self) -> list[str]:
        """Vector order: numeric fields first, then the categorical codes."""
        return self.numeric + self.categorical
