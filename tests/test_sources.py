"""Table reading and writing, and the shared working folder."""

import pytest
from pyspark.errors import AnalysisException

from tallyml.session import checkpoint_base, run_folder
from tallyml.sources.tables import read_latest, read_table, write_table, write_version


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_single_split_table_is_spread(spark, sf001):
    spread = read_table(spark, sf001, "stop_words")
    assert "RoundRobinPartitioning" in _plan(spread)
    plain = read_table(spark, sf001, "stop_words", spread=False)
    assert "RoundRobinPartitioning" not in _plan(plain)
    assert sorted(spread.collect()) == sorted(plain.collect())


def test_write_table_never_replaces_an_existing_table(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    path = str(tmp_path / "t")
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path)


def test_newest_version_is_read(spark, tmp_path):
    table = str(tmp_path / "report")
    write_version(spark.createDataFrame([(1,)], "x int"), table)
    write_version(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert sorted(r.x for r in read_latest(spark, table).collect()) == [2, 3]


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = checkpoint_base(spark)
    assert base == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
