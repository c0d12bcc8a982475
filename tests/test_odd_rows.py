"""The exact jobs on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tallyml.plans import census_jobs as C
from tallyml.plans import evaluation_jobs as E
from tallyml.plans import text_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

JOBS = [(J, n) for n in ["letter_counts", "word_counts_top30", "bigram_counts", "content_bigram_counts",
                         "top_words_per_account", "word_post_frequency", "post_token_stats", "corpus_summary"]] + \
       [(C, n) for n in ["census_line_validation", "census_preparation", "census_category_index",
                         "census_label_balance"]] + \
       [(E, n) for n in ["roc_auc", "classification_metrics", "roc_curve", "best_threshold",
                         "thresholded_predictions", "metrics_by_census_group"]]


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
def test_odd_rows_match_reference_sql(spark, odd, module, name):
    assert_matches_sql(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))
