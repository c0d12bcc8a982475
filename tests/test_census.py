"""Census jobs: DuckDB oracles, hand-made dirty records, train-fitted codes."""

import pytest
from pyspark.sql import functions as F

from tallyml.operators.features import CategoryEncoder, LabelEncoder
from tallyml.operators.records import clean_records, parse_records
from tallyml.plans import census_jobs as C
from tests.oracle import assert_matches_sql

EXACT = ["parse_census_records", "clean_census_records", "census_line_validation",
         "census_duplicate_records", "census_missing_values", "census_label_balance",
         "census_category_label_rates", "census_unseen_categories", "census_category_vocabulary",
         "census_category_index", "census_label_index", "census_preparation", "census_feature_vectors"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(C, name)(spark, sf001), sf001, getattr(C, name.upper() + "_SQL"))


def test_numeric_summary_matches_sql(spark, sf001):
    assert_matches_sql(C.census_numeric_summary(spark, sf001), sf001, C.CENSUS_NUMERIC_SUMMARY_SQL,
                       rel_tol=1e-9)


def test_dirty_records(spark):
    lines = spark.createDataFrame([(0, "1, red, 10, no"), (1, "2, ?, 20, yes."), (2, "x, blue, 30, no"),
                                   (3, "3, blue"), (4, "| a comment"), (5, ""), (6, "   \r")],
                                  "line_id long, value string")
    names = ["a", "b", "c", "y"]
    parsed = parse_records(lines, names, keys=["line_id"])
    rows = sorted(tuple(r) for r in clean_records(parsed, names, ["a", "c"], "y").collect())
    assert rows == [(0, 1.0, "red", 10.0, "no"), (1, 2.0, None, 20.0, "yes"),
                    (2, None, "blue", 30.0, "no"), (3, 3.0, "blue", None, None)]


def test_codes_fitted_on_train_only(spark):
    train = spark.createDataFrame([(v,) for v in ["b", "b", "a", "c", None, None, None]], "b string")
    enc = CategoryEncoder.fit(train, ["b"])
    test = spark.createDataFrame([(v,) for v in ["c", "c", "c", "a", "z", None]], "b string")
    got = [r.b for r in enc.transform(test).collect()]
    assert got == [2.0, 2.0, 2.0, 1.0, 3.0, 3.0]
    meta = enc.transform(test).schema["b"].metadata["ml_attr"]
    assert meta["type"] == "nominal" and len(meta["vals"]) == 4


def test_label_codes_put_majority_first(spark):
    train = spark.createDataFrame([(v,) for v in ["le50k"] * 3 + ["gt50k"] + [None]], "income string")
    enc = LabelEncoder.fit(train, "income")
    test = spark.createDataFrame([(v,) for v in ["gt50k", "le50k", "other", None]], "income string")
    assert [r[0] for r in test.select(enc.code()).collect()] == [1.0, 0.0, None, None]


def test_quantiles_within_rank_error(spark, sf001):
    clean = C.clean_census_records(spark, sf001)
    got = C.census_numeric_quantiles(spark, sf001).collect()
    assert len(got) == 2 * 6 * 3
    for r in got:
        values = [x[0] for x in clean.where(F.col("split") == r.split).select(r.field).collect()
                  if x[0] is not None]
        n = len(values)
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert r.value in values
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n


def test_preparation_quarantine_covers_every_rejected_line(spark, sf001):
    out = C.prepare_census(spark, sf001)
    parsed = C.parse_census_records(spark, sf001).count()
    assert out["prepared"].count() + out["quarantine"].count() == parsed
    reasons = {r.reason for r in out["quarantine"].select("reason").distinct().collect()}
    assert reasons <= {"short", "bad_number", "bad_label", "missing_value"}


def test_prepared_codes_keep_metadata_after_write(spark, sf001):
    prepared = C.prepare_census(spark, sf001)["prepared"]
    assert prepared.schema["native_country"].metadata["ml_attr"]["type"] == "nominal"


def test_line_validation_quarantines_every_bad_line(spark, sf001, tmp_path):
    path = str(tmp_path / "quarantine")
    status = C.census_line_validation(spark, sf001, quarantine_path=path)
    bad = {(r.split, r.line_id, r.status) for r in status.where("status != 'ok'").collect()}
    written = spark.read.parquet(path)
    assert {(r.split, r.line_id, r.status) for r in written.collect()} == bad
    assert written.where("value IS NULL").count() == 0
    assert {s for _, _, s in bad} <= {"blank", "comment", "short", "long", "bad_number", "bad_label"}
