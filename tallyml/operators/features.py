"""Feature preparation: train-fitted category codes, label codes, vectors.

Codes are fitted on the training rows only and applied unchanged to any
other rows, so a value has one code everywhere. The fitted state - one
vocabulary per categorical field and the list of classes - is small by
nature (trees need at most ``maxBins`` values per feature) and is checked
against explicit bounds before it is collected.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bounds on the state collected by fitting.
MAX_VALUES_PER_FIELD = 100_000
MAX_CLASSES = 1_000


def unpivot_strings(df: DataFrame, fields: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per input row and field: ``keys..., field, value`` (values as strings)."""
    keys = list(keys or [])
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                                for f in fields])).alias("_fv")
    return df.select(*keys, pairs).select(*keys, "_fv.field", "_fv.value")


def category_vocabulary(train: DataFrame, fields: list[str]) -> DataFrame:
    """``field, value, count, code`` for every non-null training value.

    Codes are 0-based positions by count descending, ties by value ascending.
    All fields are counted in one aggregation over (field, value); the rank
    window then runs per field over that field's distinct values only.
    """
    counts = (unpivot_strings(train, fields).where(F.col("value").isNotNull())
              .groupBy("field", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("field").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("double"))


def with_codes(df: DataFrame, vocabulary: DataFrame, fields: list[str], unknown: bool = True) -> DataFrame:
    """``df`` with each of ``fields`` replaced by its code in ``vocabulary`` (``field, value, code``).

    The vocabulary stays a table and is joined, so a field may have any
    number of values; Spark broadcasts it while it is small. NULL and values
    that it lacks get the field's number of values, or NULL without ``unknown``.
    """
    sizes = {r["field"]: r["n"] for r in vocabulary.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    coded = df
    for name in fields:
        codes = vocabulary.where(F.col("field") == name).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        found = F.coalesce("_code", F.lit(float(sizes.get(name, 0)))) if unknown else F.col("_code")
        joined = coded.join(codes, F.col(name) == F.col("_value"), "left")
        coded = joined.select(*[found.alias(name) if c == name else F.col(c) for c in df.columns])
    return coded


def fitted_vocabulary(train: DataFrame, fields: list[str], max_values: int = MAX_VALUES_PER_FIELD
                      ) -> dict[str, list[str]]:
    """Per field, its non-null training values in code order.

    One aggregation over all fields (:func:`category_vocabulary`) and one
    collect of at most ``max_values`` values per field; a larger field is an
    error rather than an unbounded transfer to the driver.
    """
    limit = max_values * len(fields)
    rows = category_vocabulary(train, fields).select("field", "value", "code").limit(limit + 1).collect()
    labels: dict[str, list[str]] = {f: [] for f in fields}
    for r in sorted(rows, key=lambda r: (r["field"], r["code"])):
        labels[r["field"]].append(r["value"])
    too_big = {f: len(v) for f, v in labels.items() if len(v) > max_values}
    if too_big or len(rows) > limit:
        raise ValueError(f"fields exceed {max_values} distinct values: {too_big}")
    return labels


class CategoryEncoder:
    """Maps categorical fields to train-fitted codes; NULL and unseen values get K.

    Built from each field's values in code order (see :func:`fitted_vocabulary`)
    as one ``StringIndexerModel`` per field. The indexer gives its outputs
    nominal ML metadata, which tree learners need to split a code as an
    unordered category.
    """

    def __init__(self, labels: dict[str, list[str]], suffix: str = "_code"):
        self.fields = list(labels)
        self.suffix = suffix
        self.labels = [labels[f] for f in self.fields]
        # One single-column model per field: each keeps its own K (a
        # multi-column model built from Python pads every field to the longest).
        self.models = [StringIndexerModel.from_labels(v, inputCol=f, outputCol=f + suffix,
                                                      handleInvalid="keep")
                       for f, v in zip(self.fields, self.labels)]

    @classmethod
    def fit(cls, train: DataFrame, fields: list[str], suffix: str = "_code",
            max_values: int = MAX_VALUES_PER_FIELD) -> "CategoryEncoder":
        """Codes by training count descending, ties by value ascending."""
        return cls(fitted_vocabulary(train, fields, max_values), suffix)

    def cardinalities(self) -> dict[str, int]:
        """K for every field (codes run 0..K, K being NULL or unseen)."""
        return {f: len(v) for f, v in zip(self.fields, self.labels)}

    def transform(self, df: DataFrame, replace: bool = True) -> DataFrame:
        """Add the codes; with ``replace`` they take the fields' own names."""
        coded = df
        for model in self.models:
            coded = model.transform(coded)
        if not replace:
            return coded
        cols = []
        for c in df.columns:
            cols.append(F.col(c + self.suffix).alias(c) if c in self.fields else F.col(c))
        # The alias keeps the nominal metadata of the indexer's output column.
        return coded.select(*cols)


class LabelEncoder:
    """Class codes: the most frequent training class is 0.0, the next 1.0 ...

    Unseen and NULL classes map to NULL. With ``positive`` given, that class
    is moved last, so in a two-class problem it gets 1.0.
    """

    def __init__(self, column: str, classes: list[str], positive: str | None = None):
        self.column = column
        self.classes = list(classes)
        if positive is not None:
            if positive not in self.classes:
                raise ValueError(f"positive class {positive!r} not in training data")
            self.classes = [c for c in self.classes if c != positive] + [positive]

    @classmethod
    def fit(cls, train: DataFrame, column: str, max_classes: int = MAX_CLASSES,
            positive: str | None = None) -> "LabelEncoder":
        classes = fitted_vocabulary(train, [column], max_classes)[column]
        return cls(column, classes, positive)

    def code(self, column: str | None = None):
        c = F.col(column or self.column)
        expr = F.lit(None).cast("double")
        for i, value in reversed(list(enumerate(self.classes))):
            expr = F.when(c == value, F.lit(float(i))).otherwise(expr)
        return expr


def assemble(df: DataFrame, inputs: list[str], output: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack ``inputs`` into one vector column (nominal metadata is carried over)."""
    return VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid=handle_invalid).transform(df)


def vector_long_form(df: DataFrame, keys: list[str], inputs: list[str]) -> DataFrame:
    """One row per key and vector slot: ``keys..., slot, feature, value``."""
    vec = assemble(df.select(*keys, *inputs), inputs)
    names = F.array(*[F.lit(n) for n in inputs])
    exploded = vec.select(*keys, F.posexplode(vector_to_array("features")).alias("slot", "value"))
    return exploded.select(*keys, F.col("slot").cast("int").alias("slot"),
                           F.element_at(names, F.col("slot") + 1).alias("feature"), "value")
