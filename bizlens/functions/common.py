"""Column helpers shared by the analyses: rounding, shares, calendar buckets, joins to totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero, with no negative zero.

    Written as ``sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d`` so that every engine doing
    IEEE double arithmetic gets the same digits (``round`` differs between engines on
    values such as 1.005).
    """
    x = col(c).cast("double")
    scale = float(10 ** digits)
    r = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(r == 0, F.lit(0.0)).otherwise(r)


def exact_pct(num: str | Column, den: str | Column, digits: int = 2,
              scale: int = 100) -> Column:
    """``scale * num / den`` for integers, rounded half away from zero exactly.

    Done in integer arithmetic on the absolute values, so a share that is exactly on a
    half rounds away from zero even when its double representation is a hair short; the
    sign is restored afterwards. NULL when ``den`` is 0 or NULL.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    factor = scale * 10 ** digits
    an, ad = F.abs(n), F.abs(d)
    # floor((2 * |n| * factor + |d|) / (2 * |d|)) is |n| * factor / |d| rounded half up.
    q = F.floor((F.lit(2) * an * F.lit(factor) + ad) / (F.lit(2) * ad))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q).cast("double") / F.lit(float(10 ** digits))
    return (F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double"))
             .when(q == 0, F.lit(0.0))
             .otherwise(signed))


#: Characters counted as surrounding white space when names are folded.
BLANKS = " \t\n\r\f\u000b"


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(BLANKS))


def fold_name(c: str | Column) -> Column:
    """Name key: surrounding white space removed, then lower-cased."""
    return F.lower(strip_blanks(c))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Double division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def monday_of(c: str | Column) -> Column:
    """Date of the Monday starting the ISO week of a date or timestamp."""
    d = col(c).cast("date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_of(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def hour_of(c: str | Column) -> Column:
    """Timestamp without zone truncated to the hour, from its wall-clock fields.

    Built from the fields rather than ``date_trunc``, which goes through the session time
    zone and would move hours that do not exist locally (daylight-saving changes).
    """
    t = col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0),
                                F.lit(0))


def wall_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, on its wall clock.

    Independent of the session time zone, so differences between two timestamps are
    exact even across daylight-saving changes.
    """
    t = col(c)
    return (F.unix_date(t.cast("date")).cast("long") * F.lit(86_400_000_000)
            + (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
            + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long"))


def as_instant(c: str | Column) -> Column:
    """A zoned timestamp whose instant is the wall-clock value read as UTC.

    Event-time watermarks and windows need zoned timestamps; this keeps their arithmetic
    on the stored wall clock whatever the session time zone is.
    """
    return F.timestamp_micros(wall_micros(c))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int (negative when reversed)."""
    return F.datediff(col(later), col(earlier)).cast("int")


_SIZE_CHECKS: dict[tuple, int] = {}


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Meant for lookup tables that are small by design (municipalities, the catalogue, the
    price list). A table over the bound is returned unhinted and joins by shuffle. The
    count is remembered per plan and input files, so a lookup is measured once per
    session rather than once per job.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _SIZE_CHECKS:
        _SIZE_CHECKS[key] = df.limit(max_rows + 1).count()
    return F.broadcast(df) if _SIZE_CHECKS[key] <= max_rows else df


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row by construction), so it is safe
    to broadcast; the join is an equi-join on a constant key.
    """
    k = "__totals_key"
    return (df.withColumn(k, F.lit(0))
              .join(F.broadcast(totals.withColumn(k, F.lit(0))), k, "left")
              .drop(k))


def in_validity(as_of: Column, valid_from: str | Column, valid_to: str | Column,
                end_exclusive: bool = True) -> Column:
    """Whether ``as_of`` lies in a validity interval whose NULL end means open."""
    vf, vt = col(valid_from), col(valid_to)
    end_ok = (as_of < vt) if end_exclusive else (as_of <= vt)
    return (vf <= as_of) & (vt.isNull() | end_ok)


def lit_date(value: str) -> Column:
    return F.lit(value).cast("date")


def lit_ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


#: Most distinct values a key may have to become indicator columns.
MAX_INDICATOR_COLUMNS = 512


def small_key_list(df: DataFrame, column: str, bound: int = MAX_INDICATOR_COLUMNS) -> list:
    """Sorted distinct values of a low-cardinality key, checked against ``bound``.

    Only the distinct keys reach the driver. A key with more values than ``bound`` is
    refused rather than turned into thousands of columns.
    """
    values = [r[0] for r in df.select(column).distinct().limit(bound + 1).collect()]
    if len(values) > bound:
        raise ValueError(f"{column} has more than {bound} distinct values")
    return sorted(v for v in values if v is not None)
