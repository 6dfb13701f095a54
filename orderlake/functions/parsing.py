"""Column expressions that turn landed text into typed values.

All rules are lenient: text that does not fit becomes NULL (or 0 where a rule says
so) instead of failing the job, because the landed feed carries junk by design.
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text by `strip`: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

# An ISO date, optionally followed by a time with a space or `T` between.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# A plain decimal number: optional minus, digits, optional point and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, keeping inner text."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def normalize_text(c: str | Column) -> Column:
    """Lower-case and strip."""
    return F.lower(strip(c))


def zero_pad(c: str | Column, width: int = 5) -> Column:
    """Left-pad with zeros to `width` characters; longer text is never truncated."""
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def is_timestamp_text(c: str | Column) -> Column:
    """True when trimmed text matches the ISO date or date-time shape."""
    return strip(c).rlike(TIMESTAMP_PATTERN)


def parse_timestamp(c: str | Column) -> Column:
    """Parse ISO `YYYY-MM-DD[( |T)HH:MM:SS]` text to timestamp_ntz.

    A date alone means midnight. Any other shape, and impossible dates such as
    `0000-00-00`, February 30th or any day of year 0000, give NULL.
    """
    s = strip(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN) & (F.substring(s, 1, 4) != "0000"), s.try_cast("timestamp_ntz"))


def is_decimal_text(c: str | Column) -> Column:
    return strip(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """Parse plain decimal text and round half away from zero to `scale` places.

    Rounding half away from zero to `scale` places depends only on the first
    `scale + 1` fractional digits, so the text is cut there before the cast; that
    keeps the result exact for any number of digits in the input. Text that is
    not a plain decimal number, or that overflows, gives NULL.
    """
    s = strip(c)
    cut = F.regexp_replace(s, r"^(-?[0-9]+)(\.[0-9]{0," + str(scale + 1) + r"})?[0-9]*$", "$1$2")
    wide = cut.try_cast(f"decimal(38,{scale + 1})")
    return F.when(s.rlike(DECIMAL_PATTERN), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))


def parse_money(c: str | Column) -> Column:
    """Money rule: parse a plain decimal to cents; anything else is NULL."""
    return parse_decimal(c, 2, 18)


def parse_money_or_zero(c: str | Column) -> Column:
    """Money rule of the order-line cleaner: bad or missing text becomes 0."""
    return F.coalesce(parse_money(c), F.lit(0).cast("decimal(18,2)"))


def parse_int(c: str | Column) -> Column:
    """Parse integer text such as `40` or `40.0`; bad text gives NULL."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(38,6)").try_cast("int"))


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(col_of(c))


def hour_start(c: str | Column) -> Column:
    """Start of the clock hour of a timestamp_ntz, without any time-zone conversion.

    `date_trunc` returns a session-zone timestamp and moves hours that fall in a
    daylight-saving gap; building the hour from its fields does not.
    """
    ts = col_of(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def date_key(c: str | Column) -> Column:
    """YYYYMMDD integer key of a date or timestamp."""
    d = F.to_date(col_of(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(c: str | Column) -> Column:
    """Inverse of `date_key`."""
    return F.to_date(col_of(c).cast("string"), "yyyyMMdd")


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole rounded half to even, NULL when whole is 0."""
    return F.bround(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), places)


def round_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of a decimal sum rounded half away from zero to `scale` places.

    `avg` on decimals rounds to six places before any later rounding, which can
    move a mean across a half-cent. This works in units of 10^-scale:
    floor((2|s| + n) / 2n), with the sign of s restored. The floor is taken as
    (a - a mod b) / b, an exact multiple, so decimal division never rounds the
    quotient however large the group. NULL when the count is 0.
    """
    units = total * F.lit(10**scale)
    n = count.cast("decimal(38,0)")
    num, den = F.abs(units) * 2 + n, n * 2
    mag = F.floor((num - F.pmod(num, den)) / den)
    signed = F.when(units < 0, -mag).otherwise(mag)
    return F.when(count > 0, (signed / F.lit(10**scale)).cast(f"decimal(38,{scale})"))
