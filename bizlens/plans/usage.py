"""Jobs over the metered usage log: price forensics, consumption reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import usage as us
from bizlens.sources.tables import Tables

WINDOW_START = "2024-01-01 00:00:00"
AS_OF = "2024-06-30"
CHANGE_TS = "2024-03-04 13:00:00"
WINDOW_END = "2024-04-29 00:00:00"
REPORT_WEEK = "2024-04-15"
CHECK_WEEK = "2024-04-22"
LOOKBACK_START = "2024-01-01"
HEAVY_CUSTOMER = 800000000
ASSUMED_START = "2024-02-01 00:00:00"


def _tx(spark, data_dir, window_start=WINDOW_START):
    return us.priced_transactions(Tables(spark, data_dir).usage_event, window_start)


def usage_price_drift_check(spark: SparkSession, data_dir: str, min_tx: int = 5,
                            tol: float = 0.10) -> DataFrame:
    """Hourly unit price and volume per service with step verdicts."""
    return us.detect_steps(_tx(spark, data_dir), min_tx, tol)


def hourly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour's price profile per service, thin hours included."""
    return us.hourly_price_profile(_tx(spark, data_dir))


def unpriced_services(spark: SparkSession, data_dir: str, window_start: str = WINDOW_START,
                      as_of: str = AS_OF) -> DataFrame:
    """Services charged at times no price-list entry covers."""
    t = Tables(spark, data_dir)
    return us.unpriced_services(t.usage_event, t.price_list, window_start, as_of)


def usage_charge_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Billed amounts against the price list per month, customer and service."""
    t = Tables(spark, data_dir)
    return us.charge_audit(t.usage_event, t.price_list, as_of)


def locate_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moment of the largest unit-price jump per service."""
    return us.locate_price_change(_tx(spark, data_dir))


def decompose_cost_change(spark: SparkSession, data_dir: str, change_ts: str = CHANGE_TS,
                          start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Price and volume effects of a cost change at a known moment."""
    return us.decompose_cost_change(_tx(spark, data_dir, start), change_ts, start, end)


def field_trust_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the claimed service key disagrees with the metered one."""
    return us.field_trust_audit(Tables(spark, data_dir).usage_event)


def cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and cost per invocation by service and call kind."""
    return us.cost_attribution(Tables(spark, data_dir).usage_event)


def weekly_usage_report(spark: SparkSession, data_dir: str,
                        week_start: str = REPORT_WEEK) -> DataFrame:
    """Weekly consumption per customer and product beside the previous week."""
    return us.weekly_consumption(Tables(spark, data_dir).usage_event, week_start)


def heavy_users(spark: SparkSession, data_dir: str, customer_id: int = HEAVY_CUSTOMER,
                top_n: int = 100) -> DataFrame:
    """Top users of one customer with cumulative share of its consumption."""
    t = Tables(spark, data_dir)
    return us.heavy_users(t.usage_event, t.app_user, customer_id, top_n)


def observed_window(spark: SparkSession, data_dir: str,
                    assumed_start: str = ASSUMED_START) -> DataFrame:
    """True first and last use per customer and product against an assumed start."""
    return us.observed_window(Tables(spark, data_dir).usage_event, assumed_start)


def usage_breakdown(spark: SparkSession, data_dir: str,
                    customer_id: int = HEAVY_CUSTOMER) -> DataFrame:
    """One customer's usage overall, per sub-unit and per week."""
    t = Tables(spark, data_dir)
    return us.usage_breakdown(t.usage_event, t.app_user, customer_id)


def session_outlier_profile(spark: SparkSession, data_dir: str,
                            customer_id: int = HEAVY_CUSTOMER, top_n: int = 20) -> DataFrame:
    """Per-session detail of the heaviest users."""
    t = Tables(spark, data_dir)
    return us.session_profile(t.usage_event, t.app_user, customer_id, top_n)


def weekly_metric_drift(spark: SparkSession, data_dir: str, lookback_start: str = LOOKBACK_START,
                        week_start: str = CHECK_WEEK, k: float = 3.0) -> DataFrame:
    """Week-over-week movement of each metric against its own history."""
    return us.weekly_metric_drift(Tables(spark, data_dir).usage_event, lookback_start,
                                  week_start, k)


def default_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which the most common setting of a product changed."""
    return us.default_changes(Tables(spark, data_dir).usage_event)


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per product and week."""
    return us.approx_weekly_active_users(Tables(spark, data_dir).usage_event)
