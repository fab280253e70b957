"""Jobs on clean or sparse input: nothing to report, nothing evaluated, many rank ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizlens.functions.ranking import global_row_number
from bizlens.operators import baskets, load
from bizlens.plans import jobs


def test_ranks_do_not_depend_on_the_number_of_ranges(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 7).alias("score"))
    order = [("score", True), ("id", False)]
    few = {tuple(r) for r in global_row_number(rows, order, partitions=3).collect()}
    many = {tuple(r) for r in global_row_number(rows, order, partitions=1000).collect()}
    want = sorted(((i, i % 7) for i in range(3000)), key=lambda r: (-r[1], r[0]))
    assert few == many == {(i, s, n) for n, (i, s) in enumerate(want, 1)}


def test_rule_with_nothing_evaluated_keeps_its_row(spark):
    recs = spark.createDataFrame([(1, "r1", "A"), (2, "r2", "B")],
                                 "customer_id int, rule string, recommended_product string")
    first = spark.createDataFrame([(1, "A")], "customer_id int, first_new_product string")
    got = {r["rule"]: (r["evaluated"], r["hits"], r["accuracy_pct"])
           for r in baskets.backtest_rules(recs, first).collect()}
    assert got["r2"] == (0, 0, None)
    assert got["r1"][:2] == (1, 1) and float(got["r1"][2]) == 100.0


def test_nightly_rerun_without_orphans_replaces_the_earlier_report(spark, sf0001, scratch_dir, monkeypatch):
    run = lambda: jobs.nightly_load_and_reconcile(
        spark, sf0001, target_path=f"{scratch_dir}/facts", out_root=f"{scratch_dir}/out",
        run_date="2024-07-01").first()
    run()
    split = load.split_by_parent

    def repaired(candidates, parents):
        return candidates, split(candidates, parents)[1].limit(0)

    monkeypatch.setattr(load, "split_by_parent", repaired)
    again = run()
    assert again["skipped"] == 0 and again["orphan_accounts"] == 0
