"""Lenient text parsers for raw dump columns.

Every raw column arrives as text. These helpers turn text into typed values
as Column expressions, so they stay inside Spark's generated code and never
raise on bad input: anything that does not match the accepted form becomes
NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional spaces, optional sign, digits, optional '.digits',
# optional spaces. Group 1 is the signed integer part.
INT_PATTERN = r"^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"

# Decimal text: optional spaces, optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent, optional spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Inclusive bounds outside which a host start date is not trusted.
EARLIEST_TRUSTED_DATE = "1900-01-01"
LATEST_TRUSTED_DATE = "2099-12-31"

# Price tiers in local money: (exclusive upper bound, name); anything above the
# last bound is 'luxury', and a missing price is 'unknown'.
PRICE_TIER_BOUNDS = [(100, "budget"), (200, "mid-range"), (400, "premium")]
TOP_PRICE_TIER = "luxury"
UNKNOWN_PRICE_TIER = "unknown"
PRICE_TIERS = ["budget", "mid-range", "premium", "luxury", "unknown"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, data_type: str = "int") -> Column:
    """Integer part of an integer-like text; NULL when malformed or out of range."""
    c = _col(c)
    # Nearly all numbers are written as Spark itself writes them; these need no pattern.
    plain = c.try_cast(data_type)
    digits = F.regexp_extract(c, INT_PATTERN, 1)
    return F.when(plain.cast("string") == c, plain).when(digits != "", digits.try_cast(data_type))


def parse_bigint(c: Column | str) -> Column:
    return parse_int(c, "bigint")


def parse_decimal(c: Column | str) -> Column:
    """Decimal or scientific number text as a double; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_money(c: Column | str) -> Column:
    """Money text such as '$1,250.00': every '$' and ',' removed, then a decimal."""
    return parse_decimal(F.replace(F.replace(_col(c), F.lit("$")), F.lit(",")))


def parse_percent(c: Column | str) -> Column:
    """Rate text such as '95%': every '%' removed, kept on the 0-100 scale."""
    return parse_decimal(F.translate(_col(c), "%", ""))


def parse_flag(c: Column | str) -> Column:
    """Exactly 't' is true, exactly 'f' is false, anything else NULL."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


# The date at the start of a text: yyyy, yyyy-M or yyyy-M-d, then nothing, or a
# space or 'T' and anything else.
LEADING_DATE = r"(?s)^ *([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T].*)?\z"


def parse_date(c: Column | str) -> Column:
    """yyyy, yyyy-M or yyyy-M-d (optionally followed by ' ...' or 'T...') as a date.

    A missing month or day is taken as 1; a date that does not exist is NULL.
    Only the part that is a date is cast, so what follows it doesn't matter.
    """
    c = _col(c)
    # Of ten characters with dashes in place and a digit at the end, the cast takes only yyyy-MM-dd: no pattern needed.
    whole = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-") & F.substring(c, 10, 1).between("0", "9")
    date = F.regexp_extract(c, LEADING_DATE, 1)
    return F.when(whole, c.try_cast("date")).when(date != "", date.try_cast("date"))


def trim_spaces(c: Column | str) -> Column:
    """Removes leading and trailing space characters; tabs and newlines stay."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Trims spaces, lower-cases, then capitalises each space-separated word."""
    return F.initcap(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or all-space text; other text is kept as it is (untrimmed)."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def guard_date(c: Column | str) -> Column:
    """ISO text of a date inside the trusted range, else NULL."""
    c = _col(c)
    lo = F.lit(EARLIEST_TRUSTED_DATE).cast("date")
    hi = F.lit(LATEST_TRUSTED_DATE).cast("date")
    return F.when(c.between(lo, hi), F.date_format(c, "yyyy-MM-dd"))


def date_key(c: Column | str) -> Column:
    """A date as a yyyyMMdd integer."""
    return F.date_format(_col(c), "yyyyMMdd").try_cast("int")


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 hex of the parts as text joined with '|' (NULL parts are skipped)."""
    return F.md5(F.concat_ws("|", *[_col(p).cast("string") for p in parts]))


def price_tier(c: Column | str) -> Column:
    """Price band name in local money."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(UNKNOWN_PRICE_TIER))
    for bound, name in PRICE_TIER_BOUNDS:
        expr = expr.when(c < bound, F.lit(name))
    return expr.otherwise(F.lit(TOP_PRICE_TIER))


MICRO = 1_000_000


def micro_units(c: Column | str) -> Column:
    """A decimal value in whole millionths, so that sums of them stay exact; NULL beyond a billion."""
    c = _col(c)
    return F.when(F.abs(c) <= 1e9, F.round(c * MICRO).cast("long"))


def _floor_div_sql(x: str, y: str) -> str:
    # Floor division of longs for y > 0, exact for negative x as well.
    return f"((({x}) - pmod(({x}), ({y}))) div ({y}))"


def half_up_ratio(num: str, den: str, digits: int, num_unit: int = 1) -> Column:
    """(num / num_unit) / den rounded half up to `digits` places, exactly.

    num and den are SQL expressions over whole numbers (for example aggregated
    columns by name). The division runs on longs, so no floating-point or
    decimal scale rounding can move a value across a half. The result is a
    double, NULL when den is 0 or NULL.
    """
    scale = 10 ** digits
    # value * scale = num * scale / (num_unit * den); round half up is
    # floor((2 * num * scale + num_unit * den) / (2 * num_unit * den)).
    d = f"(cast({den} as bigint) * {num_unit})"
    x = f"(2 * cast({num} as bigint) * {scale} + {d})"
    q = _floor_div_sql(x, f"(2 * {d})")
    return F.expr(f"CASE WHEN cast({den} as bigint) > 0 THEN cast({q} as double) / cast({scale} as double) END")


def half_up_mean_of_micros(sum_micros: str, n: str, digits: int) -> Column:
    """Mean of values summed in millionths, rounded half up; NULL when n is 0."""
    return half_up_ratio(sum_micros, n, digits, num_unit=MICRO)
