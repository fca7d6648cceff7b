"""Schema definitions and validation for inputs and batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a batch does not match its table's schema."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_HISTORY_SCHEMA = build_schema(
    product_id=StringType(), week=StringType(), period=StringType(), sales=DoubleType()
)

BUY_BOX_SCHEMA = build_schema(
    product_code=StringType(),
    buy_box_winning_seller=StringType(),
    observed_buy_box=DoubleType(),
    period=StringType(),
    marketplace=StringType(),
    reporting_range=StringType(),
    loaded_at=TimestampNTZType(),
)

REPORT_SCHEMA = build_schema(
    product_id=StringType(),
    seller_name=StringType(),
    buy_box_percent=DoubleType(),
    period=StringType(),
    anchor=DoubleType(),
    lost_sales=DoubleType(),
    flag=DoubleType(),
    report_run_date=StringType(),
)

REPORT_BATCHES_SCHEMA = StructType(
    [*REPORT_SCHEMA.fields, StructField("batch_id", LongType())]
)


def build_empty_query(schema: StructType) -> str:
    """Build a query that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {columns} LIMIT 0"


def require_columns(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    """Select ``columns``, ignoring the case of the input's names, or raise ``SchemaError`` listing any missing."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name not in available_columns]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the required columns: {', '.join(missing_columns)}"
        )
    return df.selectExpr(*columns)


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    can_widen = isinstance(actual_type, NumericType) and isinstance(
        expected_type, DoubleType
    )
    return (
        actual_type == expected_type or can_widen or isinstance(actual_type, NullType)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``schema``, or raise ``SchemaError`` if incompatible.

    Numeric types may widen to double. Missing columns, extra columns and incompatible types are rejected.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    if sorted(df.columns) != sorted(schema.names):
        raise SchemaError(f"expected the columns {schema.names}, got {df.columns}")
    for field in schema:
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"{field.name} must be {field.dataType.simpleString()}, got {actual_types[field.name].simpleString()}"
            )
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )
