"""Column expressions, built as Spark SQL strings so that they compose and execute in the JVM.

Arguments are column names or other expressions. User-supplied values and data values are never
interpolated as SQL text by these functions; they are added to query plans as literals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that require them, such as ``agg``."""
    return [expr(expression) for expression in expressions]
