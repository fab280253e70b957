"""Jobs whose output is defined by their purpose: checked by their own invariants."""

from __future__ import annotations

import math

from bizlens.plans import modelling as mplan
from bizlens.plans import propensity as pplan


def test_rankings_are_compared_at_equal_call_volume(spark, sf001):
    rows = mplan.expected_value_comparison(spark, sf001).collect()
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product_key, []).append(r)
    assert by_product
    for product, rules in by_product.items():
        assert {r.rule for r in rules} == {"probability", "expected_value", "value_only"}
        called = {r.called for r in rules}
        assert called == {math.ceil(rules[0].candidates * 0.1)}, product
        p = [r for r in rules if r.rule == "probability"][0]
        assert p.uplift_vs_probability_pct in (None, 0.0)


def test_leakage_findings_cover_each_check(spark, sf001):
    rows = {r.check: r for r in pplan.leakage_audit(spark, sf001).collect()}
    assert rows["feature_rows_with_other_freeze"]["count"] == 0
    assert rows["train_holdout_window_overlap"].verdict == "OK"
    assert all(r.verdict == ("LEAK" if r["count"] > 0 else "OK") for r in rows.values())
    assert {"contacts_loaded_after_freeze", "contacts_after_conversion"} <= set(rows)
