"""Plan checks: column pruning, no Python in the hot path, one shuffle for top-k text jobs."""

import pytest

from tallyml.plans import census_jobs as C
from tallyml.plans import evaluation_jobs as E
from tallyml.plans import text_jobs as J


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [J.word_counts, J.bigram_counts, J.letter_counts, J.top_content_words,
                                 J.corpus_summary, C.census_preparation, E.roc_curve])
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [J.word_counts_top30, J.bigram_counts_top30, J.top_content_words])
def test_top_k_has_one_shuffle(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One shuffle by key; a small single-split table may add the loader's round-robin spread.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange") - plan.count("RoundRobinPartitioning") == 1
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_text(spark, sf001):
    plan = _plan(J.word_counts(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan


def test_stop_words_inline_as_hash_set(spark, sf001):
    assert "INSET" in _optimized(J.content_bigram_counts(spark, sf001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(J.top_words_per_account(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_letter_counts_generate_no_row_per_character(spark, sf001):
    plan = _plan(J.letter_counts(spark, sf001))
    assert "regexp_extract_all" not in plan and "split(" not in plan
