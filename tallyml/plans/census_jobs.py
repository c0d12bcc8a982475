"""Census record jobs: parsing, cleaning, validation, profiling and preparation.

Inputs are the raw line tables ``census_train`` and ``census_test``
(``line_id, value``), read from ``data_dir``. Train lines are split
``'train'`` and test lines ``'test'``; every record line counts, repeated
lines included. Codes are always fitted on the training lines only. The
``*_SQL`` constants state each exact result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyml.operators.features import category_vocabulary, unpivot_strings, vector_long_form, with_codes
from tallyml.operators.metrics import largest_share_gap, score_ladder
from tallyml.operators.preparation import RecordPreparation
from tallyml.operators.records import clean_records, parse_records, with_line_status
from tallyml.functions.records import is_record_line, strip_trailing
from tallyml.session import run_folder
from tallyml.sources.records import (CENSUS_CATEGORICAL, CENSUS_FIELDS, CENSUS_LABEL,
                                     CENSUS_NUMERIC, census_lines)
from tallyml.sources.tables import write_table

# The two classes of the income label, after one trailing '.' is removed.
CENSUS_CLASSES = ["gt50k", "le50k"]

# The class counted as positive in label-rate profiles.
CENSUS_POSITIVE = "gt50k"

KEYS = ["split", "line_id"]


def _lines(spark: SparkSession, data_dir: str, splits=("train", "test")) -> DataFrame:
    return census_lines(spark, data_dir, splits)


def _clean(spark: SparkSession, data_dir: str, splits=("train", "test")) -> DataFrame:
    parsed = parse_records(_lines(spark, data_dir, splits), CENSUS_FIELDS, "value", KEYS)
    return clean_records(parsed, CENSUS_FIELDS, CENSUS_NUMERIC, CENSUS_LABEL)


def census_preparation_fit(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> RecordPreparation:
    """Codes fitted on the training lines of ``data_dir``.

    ``keys`` are the columns carried through preparation (default
    ``split, line_id``); the lines given to it later must have them.
    """
    keys = list(keys or KEYS)
    train = _lines(spark, data_dir, ("train",))
    return RecordPreparation(train, CENSUS_FIELDS, CENSUS_NUMERIC, CENSUS_CATEGORICAL, CENSUS_LABEL,
                             keys=keys)


# ---------------------------------------------------------------- DuckDB building blocks

def _num_sql(f):
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({f} AS DOUBLE) END AS {f}"


def _label_sql(f):
    return (f"CASE WHEN {f} = '?' THEN NULL WHEN ends_with({f}, '.') THEN left({f}, length({f}) - 1) "
            f"ELSE {f} END AS {f}")


_CLEAN_CTE = (r"""
raw_ AS (SELECT 'train' AS split, line_id, value FROM census_train
         UNION ALL SELECT 'test' AS split, line_id, value FROM census_test),
trim_ AS (SELECT split, line_id, rtrim(value, ' ' || chr(9) || chr(13)) AS v FROM raw_),
rec_ AS (SELECT split, line_id, v, string_split(v, ', ') AS p FROM trim_
         WHERE length(v) > 0 AND NOT starts_with(v, '|')),
parsed_ AS (SELECT split, line_id, """ + ", ".join(f"p[{i + 1}] AS {f}" for i, f in enumerate(CENSUS_FIELDS))
    + """ FROM rec_),
clean_ AS (SELECT split, line_id, """
    + ", ".join(_num_sql(f) if f in CENSUS_NUMERIC else _label_sql(f) if f == CENSUS_LABEL
                else f"NULLIF({f}, '?') AS {f}" for f in CENSUS_FIELDS)
    + """ FROM parsed_),
vocab_ AS (""" + " UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS value, count(*) AS count FROM clean_ "
        f"WHERE split = 'train' AND {f} IS NOT NULL GROUP BY {f}" for f in CENSUS_CATEGORICAL) + """),
codes_ AS (SELECT field, value, count,
                  row_number() OVER (PARTITION BY field ORDER BY count DESC, value) - 1 AS code FROM vocab_),
k_ AS (SELECT field, count(*) AS k FROM codes_ GROUP BY field),
labels_ AS (SELECT income, row_number() OVER (ORDER BY count(*) DESC, income) - 1 AS code
            FROM clean_ WHERE split = 'train' AND income IS NOT NULL GROUP BY income),
coded_ AS (SELECT c.split, c.line_id, """ + ", ".join(f"c.{f}" for f in CENSUS_NUMERIC) + ", "
    + ", ".join(f"CAST(coalesce(v_{f}.code, (SELECT k FROM k_ WHERE field = '{f}'), 0) AS DOUBLE) AS {f}"
                for f in CENSUS_CATEGORICAL)
    + """, c.income, CAST(l.code AS DOUBLE) AS label
           FROM clean_ c """
    + " ".join(f"LEFT JOIN (SELECT value, code FROM codes_ WHERE field = '{f}') v_{f} ON c.{f} = v_{f}.value"
               for f in CENSUS_CATEGORICAL)
    + """ LEFT JOIN labels_ l ON c.income = l.income),
prepared_ AS (SELECT split, line_id, """ + ", ".join(CENSUS_NUMERIC + CENSUS_CATEGORICAL) + """, label
              FROM coded_ WHERE """ + " AND ".join(f"{f} IS NOT NULL" for f in CENSUS_NUMERIC + ["label"]) + """)
""")


# ---------------------------------------------------------------- parsing and cleaning

def parse_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 named string fields of every record line, uncleaned."""
    return parse_records(_lines(spark, data_dir), CENSUS_FIELDS, "value", KEYS)


PARSE_CENSUS_RECORDS_SQL = "WITH " + _CLEAN_CTE + "SELECT * FROM parsed_"


def clean_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records: ``?`` NULL, numeric fields DOUBLE, label with one '.' off."""
    return _clean(spark, data_dir)


CLEAN_CENSUS_RECORDS_SQL = "WITH " + _CLEAN_CTE + "SELECT * FROM clean_"


def census_line_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The status of every raw line: ``split, line_id, status``.

    Lines whose status is not ``ok`` are also written, with their status and
    text, to a quarantine table (``quarantine_path``, by default a new folder
    under the checkpoint folder).
    """
    checked = with_line_status(_lines(spark, data_dir), [CENSUS_FIELDS.index(f) for f in CENSUS_NUMERIC],
                               CENSUS_FIELDS.index(CENSUS_LABEL), CENSUS_CLASSES, len(CENSUS_FIELDS))
    path = quarantine_path or run_folder(spark, "census_line_validation") + "/quarantine"
    write_table(checked.where(F.col("status") != "ok"), path)
    return checked.select(*KEYS, "status")


CENSUS_LINE_VALIDATION_SQL = "WITH " + _CLEAN_CTE + r""",
s_ AS (SELECT split, line_id, v, string_split(v, ', ') AS p FROM trim_)
SELECT split, line_id,
       CASE WHEN length(v) = 0 THEN 'blank'
            WHEN starts_with(v, '|') THEN 'comment'
            WHEN len(p) < 15 THEN 'short'
            WHEN len(p) > 15 THEN 'long'
            WHEN """ + " OR ".join(
    f"NOT (p[{CENSUS_FIELDS.index(f) + 1}] = '?' OR regexp_full_match(p[{CENSUS_FIELDS.index(f) + 1}], "
    f"'-?[0-9]+(\\.[0-9]+)?'))" for f in CENSUS_NUMERIC) + r""" THEN 'bad_number'
            WHEN (CASE WHEN ends_with(p[15], '.') THEN left(p[15], length(p[15]) - 1) ELSE p[15] END)
                 NOT IN ('gt50k', 'le50k') THEN 'bad_label'
            ELSE 'ok' END AS status
FROM s_"""


def census_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record texts occurring on two or more lines of a file: ``split, value, copies, first_line_id``."""
    lines = _lines(spark, data_dir).select("split", "line_id", strip_trailing("value").alias("value"))
    return (lines.where(is_record_line("value")).groupBy("split", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
            .where(F.col("copies") >= 2))


CENSUS_DUPLICATE_RECORDS_SQL = "WITH " + _CLEAN_CTE + r"""
SELECT split, v AS value, CAST(count(*) AS BIGINT) AS copies, min(line_id) AS first_line_id
FROM rec_ GROUP BY split, v HAVING count(*) >= 2"""


# ---------------------------------------------------------------- profiles

def census_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per split and field after cleaning: ``split, field, record_lines, nulls``.

    One aggregation per split computes all 15 counts; the result is then
    unpivoted, so the records are scanned once.
    """
    clean = _clean(spark, data_dir)
    sums = clean.groupBy("split").agg(F.count(F.lit(1)).alias("_n"), *[
        F.sum(F.col(f).isNull().cast("long")).alias(f) for f in CENSUS_FIELDS])
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("nulls"))
                               for f in CENSUS_FIELDS])).alias("_r")
    return sums.select("split", "_n", rows).select(
        "split", "_r.field", F.col("_n").alias("record_lines"), F.col("_r.nulls").alias("nulls"))


CENSUS_MISSING_VALUES_SQL = "WITH " + _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT split, '{f}' AS field, CAST(count(*) AS BIGINT) AS record_lines, "
    f"CAST(count(*) - count({f}) AS BIGINT) AS nulls FROM clean_ GROUP BY split" for f in CENSUS_FIELDS)


def census_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, field, n, min, max, mean, stddev`` (sample) of each numeric field."""
    clean = _clean(spark, data_dir)
    aggs = []
    for f in CENSUS_NUMERIC:
        aggs += [F.count(f).alias(f"{f}__n"), F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"),
                 F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__sd")]
    sums = clean.groupBy("split").agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}__n").alias("n"),
                                        F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"),
                                        F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__sd").alias("stddev"))
                               for f in CENSUS_NUMERIC])).alias("_r")
    return sums.select("split", rows).select("split", "_r.*")


CENSUS_NUMERIC_SUMMARY_SQL = "WITH " + _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT split, '{f}' AS field, CAST(count({f}) AS BIGINT) AS n, min({f}) AS min, max({f}) AS max, "
    f"avg({f}) AS mean, stddev_samp({f}) AS stddev FROM clean_ GROUP BY split" for f in CENSUS_NUMERIC)


def census_numeric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per split and numeric field: ``split, field, q, value``.

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so the figures cost one aggregation; with ``accuracy`` 10,000 the rank
    error is at most 0.01% of the non-null values, and each value is one
    that occurs in the field.
    """
    qs = [0.25, 0.5, 0.75]
    clean = _clean(spark, data_dir)
    sums = clean.groupBy("split").agg(*[
        F.percentile_approx(f, qs, accuracy).alias(f) for f in CENSUS_NUMERIC])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(q).alias("q"), F.get(F.col(f), i).alias("value"))
        for f in CENSUS_NUMERIC for i, q in enumerate(qs)])).alias("_r")
    return sums.select("split", rows).select("split", "_r.*")


def census_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, income, records, share`` of the normalised label, NULL its own group."""
    counts = _clean(spark, data_dir).groupBy("split", "income").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("records") / total)


CENSUS_LABEL_BALANCE_SQL = "WITH " + _CLEAN_CTE + r"""
SELECT split, income, CAST(count(*) AS BIGINT) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM clean_ GROUP BY split, income"""


def census_category_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical field and training value: ``records, positives, positive_rate``."""
    clean = _clean(spark, data_dir, ("train",)).where(F.col(CENSUS_LABEL).isin(*CENSUS_CLASSES))
    flagged = clean.withColumn("_pos", (F.col(CENSUS_LABEL) == CENSUS_POSITIVE).cast("long"))
    pairs = unpivot_strings(flagged, CENSUS_CATEGORICAL, ["_pos"])
    return (pairs.groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_pos").alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("records")))


CENSUS_CATEGORY_LABEL_RATES_SQL = "WITH " + _CLEAN_CTE + r""",
t_ AS (SELECT * FROM clean_ WHERE split = 'train' AND income IN ('gt50k', 'le50k'))
""" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value, CAST(count(*) AS BIGINT) AS records, "
    f"CAST(sum(CASE WHEN income = 'gt50k' THEN 1 ELSE 0 END) AS BIGINT) AS positives, "
    f"sum(CASE WHEN income = 'gt50k' THEN 1 ELSE 0 END) / count(*) AS positive_rate FROM t_ GROUP BY {f}"
    for f in CENSUS_CATEGORICAL)


def census_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test values of each categorical field that no training line has: ``field, value, test_records``."""
    clean = _clean(spark, data_dir)
    pairs = unpivot_strings(clean, CENSUS_CATEGORICAL, ["split"]).where(F.col("value").isNotNull())
    train = pairs.where(F.col("split") == "train").select("field", "value").distinct()
    test = (pairs.where(F.col("split") == "test").groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("test_records")))
    return test.join(train, ["field", "value"], "left_anti")


CENSUS_UNSEEN_CATEGORIES_SQL = "WITH " + _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value, CAST(count(*) AS BIGINT) AS test_records FROM clean_ "
    f"WHERE split = 'test' AND {f} IS NOT NULL AND {f} NOT IN "
    f"(SELECT {f} FROM clean_ WHERE split = 'train' AND {f} IS NOT NULL) GROUP BY {f}"
    for f in CENSUS_CATEGORICAL)


# ---------------------------------------------------------------- codes

def census_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-fitted code of every categorical value: ``field, value, count, code``."""
    return category_vocabulary(_clean(spark, data_dir, ("train",)), CENSUS_CATEGORICAL)


CENSUS_CATEGORY_VOCABULARY_SQL = "WITH " + _CLEAN_CTE + \
    "SELECT field, value, CAST(count AS BIGINT) AS count, CAST(code AS DOUBLE) AS code FROM codes_"


def _written_vocabulary(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """The train-fitted codes of ``fields`` as a table of its own."""
    path = run_folder(spark, "census_vocabulary") + "/codes"
    write_table(category_vocabulary(_clean(spark, data_dir, ("train",)), fields), path)
    return spark.read.parquet(path)


def census_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight categorical fields of every record line replaced by their codes."""
    vocabulary = _written_vocabulary(spark, data_dir, CENSUS_CATEGORICAL)
    return with_codes(_clean(spark, data_dir).select(*KEYS, *CENSUS_CATEGORICAL), vocabulary, CENSUS_CATEGORICAL)


CENSUS_CATEGORY_INDEX_SQL = "WITH " + _CLEAN_CTE + \
    "SELECT split, line_id, " + ", ".join(CENSUS_CATEGORICAL) + " FROM coded_"


def census_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, line_id, income, label`` with train-fitted label codes (NULL if unknown)."""
    clean = _clean(spark, data_dir).select(*KEYS, CENSUS_LABEL, F.col(CENSUS_LABEL).alias("label"))
    codes = _written_vocabulary(spark, data_dir, [CENSUS_LABEL]).withColumn("field", F.lit("label"))
    return with_codes(clean, codes, ["label"], unknown=False)


CENSUS_LABEL_INDEX_SQL = "WITH " + _CLEAN_CTE + "SELECT split, line_id, income, label FROM coded_"


# ---------------------------------------------------------------- preparation

def prepare_census(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Fit codes on train, prepare both splits and write them with a quarantine.

    The raw lines are read, parsed and encoded once and written as one table
    ``<out_dir>/records`` partitioned by ``split`` and ``kind``: the
    prepared rows and the quarantine (rejected record lines with a reason
    and their text) are its two halves, read back by partition pruning, so
    later stages start from files rather than from the parsing lineage.
    Returns the fitted preparation, the folder, and both DataFrames.
    """
    out_dir = out_dir or run_folder(spark, "census_preparation")
    prep = census_preparation_fit(spark, data_dir)
    kind = F.when(F.col("reason").isNull(), F.lit("prepared")).otherwise(F.lit("rejected"))
    records = prep.encode_all(_lines(spark, data_dir)).withColumn("kind", kind)
    write_table(records, f"{out_dir}/records", partition_by=["split", "kind"])
    written = spark.read.parquet(f"{out_dir}/records")
    cols = KEYS + CENSUS_NUMERIC + CENSUS_CATEGORICAL + ["label"]
    return {"prepared": written.where(F.col("kind") == "prepared").select(*cols), "preparation": prep,
            "out_dir": out_dir,
            "quarantine": written.where(F.col("kind") == "rejected").select(*KEYS, "reason", "value")}


def census_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of both splits (codes fitted on train only)."""
    return prepare_census(spark, data_dir)["prepared"]


CENSUS_PREPARATION_SQL = "WITH " + _CLEAN_CTE + "SELECT * FROM prepared_"


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-slot vector of every model-ready row in long form: ``split, line_id, slot, feature, value``."""
    prepared = prepare_census(spark, data_dir)["prepared"]
    return vector_long_form(prepared, KEYS, CENSUS_NUMERIC + CENSUS_CATEGORICAL)


CENSUS_FEATURE_VECTORS_SQL = "WITH " + _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT split, line_id, {i} AS slot, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM prepared_"
    for i, f in enumerate(CENSUS_NUMERIC + CENSUS_CATEGORICAL))


# ---------------------------------------------------------------- drift

def census_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each field's values moved from the training to the test records: ``field, train_records, test_records, distance``.

    For numbers it is the largest difference between the two cumulative
    shares, and missing ones are left out. For categories it is half the sum
    of the differences of their shares, NULL being a category.
    """
    clean = _clean(spark, data_dir)
    is_train = (F.col("split") == "train").cast("double").alias("is_train")
    numbers = clean.select(is_train, F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("x")) for f in CENSUS_NUMERIC])).alias("v"))
    numeric = largest_share_gap(score_ladder(numbers.select("is_train", "v.*"), ["field"], "x", "is_train"), ["field"])

    pairs = unpivot_strings(clean.withColumn("is_train", is_train), CENSUS_CATEGORICAL, ["is_train"])
    counts = pairs.groupBy("field", "value").agg(F.sum("is_train").cast("long").alias("train"), F.sum(1 - F.col("is_train")).cast("long").alias("test"))
    field = Window.partitionBy("field")
    shares = counts.select("field", "train", "test", F.sum("train").over(field).alias("all_train"), F.sum("test").over(field).alias("all_test"))
    gap = F.abs(F.try_divide("train", "all_train") - F.try_divide("test", "all_test"))
    categorical = shares.groupBy("field").agg(F.first("all_train"), F.first("all_test"), (F.sum(gap) / 2).alias("distance"))

    fields = spark.createDataFrame([(f,) for f in CENSUS_NUMERIC + CENSUS_CATEGORICAL], "field string")
    found = numeric.unionAll(categorical).toDF("field", "train_records", "test_records", "distance")
    return fields.join(found, "field", "left").na.fill(0, ["train_records", "test_records"])


CENSUS_DRIFT_SQL = "WITH " + _CLEAN_CTE + ", v_ AS (" + " UNION ALL ".join(
    [f"SELECT '{f}' AS field, split, {f} AS x, NULL AS s FROM clean_ WHERE {f} IS NOT NULL" for f in CENSUS_NUMERIC]
    + [f"SELECT '{f}' AS field, split, NULL AS x, {f} AS s FROM clean_" for f in CENSUS_CATEGORICAL]) + r"""),
n_ AS (SELECT field, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b FROM v_ GROUP BY 1),
g_ AS (SELECT field, x, s, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b FROM v_ GROUP BY ALL),
c_ AS (SELECT g_.field, x, abs(g_.a / n_.a - g_.b / n_.b) AS gap, abs(sum(g_.a) OVER w / n_.a - sum(g_.b) OVER w / n_.b) AS below
       FROM g_ JOIN n_ USING (field) WINDOW w AS (PARTITION BY g_.field ORDER BY x))
SELECT field, CAST(max(n_.a) AS BIGINT) AS train_records, CAST(max(n_.b) AS BIGINT) AS test_records,
       CASE WHEN max(x) IS NULL THEN sum(gap) / 2 ELSE max(below) END AS distance
FROM c_ JOIN n_ USING (field) GROUP BY field"""
