"""SQL expressions for sales, share and currency calculations."""


def parse_measure(column: str) -> str:
    """Cast a number, decimal or numeric string to double. NaN and non-numeric strings become null."""
    return f"nanvl(try_cast({column} AS DOUBLE), NULL)"


def lost_sales_cents(anchor: str, percent: str) -> str:
    """Compute a seller's share of the anchor sales in whole cents, rounding half to even.

    Rounding applies to the binary double, so 1.015 gives 101 and 0.545 gives 55. Spark's
    ``round`` and ``bround`` use the decimal representation, and neither reproduces both results.
    """
    return f"rint({anchor} * ({percent} / 100) * 100)"


def lost_sales(anchor: str, percent: str) -> str:
    """Compute a seller's share of the anchor sales, rounded to the cent."""
    return f"{lost_sales_cents(anchor, percent)} / 100"


def total(value: str, where: str | None = None) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def rounded_sum(value: str, where: str | None = None) -> str:
    """Round ``total`` to two decimals to remove floating-point noise caused by summation order."""
    return f"round({total(value, where)}, 2)"


def short_history_flag(weeks_available: str, threshold: int) -> str:
    return f"int({weeks_available} < {threshold})"
