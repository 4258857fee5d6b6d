"""Exact money arithmetic.

Money is ``decimal(18,2)`` throughout. Rounding is half away from zero, which
is what Spark's ``round`` does on decimals. Sums are cast back to a narrow
decimal before dividing so the quotient keeps a long scale and a rounding to
two places is exact, not a rounding of an already rounded value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(20,2)"


def hundred() -> Column:
    """The exact decimal 100, for percentages."""
    return F.lit(100).cast("decimal(3,0)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, places: int = 2, dtype: str = MONEY) -> Column:
    """Round half away from zero and cast to a money type."""
    return F.round(_col(c), places).cast(dtype)


def money_sum(c: Column | str) -> Column:
    """Exact sum, rounded to cents; null over no non-null values."""
    return money(F.sum(_col(c)))


def wide_sum(c: Column | str) -> Column:
    """Exact sum in a decimal narrow enough to keep a long scale when divided."""
    return F.sum(_col(c)).cast(WIDE_MONEY)


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never an error)."""
    return F.try_divide(num, F.when(den != 0, den))


def mean_money(c: Column | str, places: int = 2, dtype: str = MONEY) -> Column:
    """Mean of a money column as sum / count, rounded half away from zero."""
    c = _col(c)
    return money(ratio(wide_sum(c), F.count(c).cast("decimal(20,0)")), places, dtype)


def pct(num: Column, den: Column, places: int = 2, dtype: str = MONEY) -> Column:
    """num × 100 / den rounded half away from zero; null when den is 0."""
    return money(ratio(num * hundred(), den), places, dtype)


def margin_on_total(profit: str = "profit", total: str = "total_amount") -> Column:
    """Aggregate margin: sum(profit) / sum(total, tax included) × 100."""
    return pct(wide_sum(profit), wide_sum(total))


def margin_on_net(profit: str = "profit", net: str = "net_amount") -> Column:
    """BI margin: sum(profit) / sum(net) × 100, and 0 when the net sum is 0 or null."""
    return F.coalesce(pct(wide_sum(profit), wide_sum(net)), F.lit(0).cast(MONEY))


def mean_of(c: Column | str, places: int = 2, dtype: str = MONEY) -> Column:
    """Mean of non-null decimal values (such as row margins) as sum / count."""
    return mean_money(c, places, dtype)


# Reference SQL (DuckDB) for tests. DuckDB divides decimals in floating
# point, so exact results are computed on integer cents: ``round_ratio_sql``
# rounds num / den half away from zero in integers.

def cents_sql(x: str) -> str:
    """Integer cents of a 2-place decimal SQL expression."""
    return f"(({x}) * 100)::HUGEINT"


def round_ratio_sql(num: str, den: str) -> str:
    """num / den rounded half away from zero to an integer; NULL when den is 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def pct_sql(num_cents: str, den_cents: str, places: int = 2) -> str:
    """num × 100 / den at ``places`` decimals, exact, from integer-cent operands."""
    scale = 10 ** places
    return (f"({round_ratio_sql(f'({num_cents}) * {100 * scale}', den_cents)}::DECIMAL(38,0)"
            f" / {scale})::DECIMAL(18,{places})")


def mean_sql(x: str, places: int = 2) -> str:
    """Mean of a 2-place decimal column, rounded half away from zero, exact."""
    scale = 10 ** places
    num = f"sum({cents_sql(x)}) * {scale}"
    return (f"({round_ratio_sql(num, f'count({x}) * 100')}::DECIMAL(38,0) / {scale})"
            f"::DECIMAL(18,{places})")
