"""Every job that has a reference SQL text gives the same rows as DuckDB does on it."""

from __future__ import annotations

import pytest

from bizlens.plans import reference_sql
from bizlens.plans import jobs
from tests.oracle import assert_same_rows


#: Jobs that write their result before returning it read back; the rows must not change.
WRITTEN = {
    "propensity_feature_build": jobs.write_feature_snapshot,
    "conversion_date_resolution": jobs.write_conversions,
    "out_of_time_labels": jobs.write_split_labels,
    "call_list": jobs.write_call_list,
    "next_best_product": jobs.write_recommendations,
    "weekly_usage_report": jobs.weekly_usage_report,
}


@pytest.mark.parametrize("name", sorted(WRITTEN))
def test_written_results_match_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(WRITTEN[name](spark, data_dir), reference_sql(name), data_dir)
