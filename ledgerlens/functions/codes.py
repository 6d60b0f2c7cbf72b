"""Column expressions for codes, accounts, money and report labels.

All functions return ``Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_MONEY = T.DecimalType(38, 4)

# A whole 32-bit integer as the source database converts text: optional
# surrounding spaces, an optional sign and digits.  A blank text or a lone
# sign converts to 0.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
_BLANK_OR_SIGN = r"^ *[+-]? *\z"

# A plain decimal number: optional sign, digits and at most one point.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# A label token: a maximal run of non-white-space characters that directly
# follows a colon and a space, white space in the Unicode sense.
LABEL_TOKEN = r"(?U)(?<=: )\S+"

# Account classes of the receivables ledger.
BILLED_ACCOUNTS = (Decimal("401"), Decimal("421"), Decimal("422"))
RECEIVED_ACCOUNTS = (Decimal("111"),)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: dt.datetime) -> Column:
    """A timestamp literal without time zone, whatever the zone of the host."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_overhead_code(c: Column | str) -> Column:
    """True when a project code converts to a 32-bit integer (overhead).

    '100', ' -7 ', '' and '+' are overhead; '100.50', '1e3' and '2147483648'
    are not.  NULL gives false.
    """
    c = _col(c)
    whole = c.rlike(_INTEGER_TEXT) & c.try_cast("int").isNotNull()
    return F.coalesce(whole | c.rlike(_BLANK_OR_SIGN), F.lit(False))


def is_real_project(c: Column | str) -> Column:
    """A real project: a code that is present and not an overhead integer."""
    c = _col(c)
    return c.isNotNull() & ~is_overhead_code(c)


def plain_decimal(c: Column | str) -> Column:
    """Text that is a plain decimal (sign, digits, point) as decimal(38,4), else NULL."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(RESULT_MONEY))


def account_number(c: Column | str) -> Column:
    """An account code read as a number after removing surrounding spaces.

    '401', '401.00', ' 401.0000' are one account; 'n/a' and NULL give NULL so
    they match no account class.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast("decimal(38,18)"))


def in_accounts(account: Column, accounts) -> Column:
    """Whether a numeric account is one of ``accounts`` (NULL gives false)."""
    return F.coalesce(account.isin([F.lit(a) for a in accounts]), F.lit(False))


def remove_spaces(c: Column | str) -> Column:
    """Remove every space, inner ones included (the displayed phase name)."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def composite_key(project: Column | str, phase: Column | str) -> Column:
    """'project ; phase'; NULL when either part is NULL."""
    return F.concat(_col(project), F.lit(" ; "), _col(phase))


def labor_cost(regular: Column | str, overtime: Column | str) -> Column:
    """Regular plus overtime amount; NULL when either is NULL."""
    return _col(regular) + _col(overtime)


def percent_of(amount: Column | str, pct: Column | str) -> Column:
    """amount * pct * 0.01 in exact decimal arithmetic."""
    return _col(amount) * _col(pct) * F.lit(Decimal("0.01"))


def round_money(c: Column) -> Column:
    """Round to cents, halves away from zero."""
    return F.round(c, 2)


def recognized_revenue(rev_type: Column | str, fee: Column | str, pct: Column | str) -> Column:
    """Whole fee for time-and-materials ('TM'), else the earned share rounded to cents."""
    return F.when(_col(rev_type) == "TM", _col(fee).cast(RESULT_MONEY)).otherwise(
        round_money(percent_of(fee, pct)).cast(RESULT_MONEY))


def money(c: Column | str) -> Column:
    """Cast a money expression to the decimal(38,4) result type."""
    return _col(c).cast(RESULT_MONEY)


def first_label_token(c: Column | str) -> Column:
    """First label token of a cell, NULL if there is none."""
    return F.regexp_substr(_col(c), F.lit(LABEL_TOKEN))


def all_label_tokens(c: Column | str) -> Column:
    """All label tokens of a cell joined without separator, '' if none."""
    return F.coalesce(
        F.array_join(F.regexp_extract_all(_col(c), F.lit(LABEL_TOKEN), 0), ""), F.lit(""))


def number_or_zero(c: Column | str) -> Column:
    """A reported cell as a number: NULL or '' count as 0, other text must be a plain decimal."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(Decimal("0")).cast(RESULT_MONEY)).otherwise(
        plain_decimal(c))


def whole_count(c: Column | str) -> Column:
    """A stored count as a number; text that isn't a whole number, or NULL, ends the job with an error."""
    text = F.trim(_col(c))
    message = F.concat(F.lit("not a whole number: "), F.coalesce(F.concat(F.lit("'"), _col(c), F.lit("'")), F.lit("NULL")))
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.cast("bigint")).otherwise(F.raise_error(message).cast("bigint"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of a timestamp."""
    return F.date_trunc("week", _col(ts)).cast("date")
