"""Read deliveries, the raw input rows for a load.

A delivery has ``seq`` (the row's arrival order) and ``batch_id`` (its insert batch), followed by
the table's columns except the id. Rows with the same ``seq`` are duplicates of one input row.
The data is otherwise unvalidated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.operators.defaults import default_value
from gablework.operators.frames import row_hash
from gablework.schema import TableSpec


def _get_delivery_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.delivery}.parquet"


def read_delivery(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table's delivery with its declared schema, without deduplicating."""
    return spark.read.schema(spec.delivery_schema).parquet(
        _get_delivery_path(folder, spec)
    )


def read_delivery_with_defaults(
    spark: SparkSession, folder: str, spec: TableSpec, now: datetime
) -> DataFrame:
    """Read a delivery for loading, using a column's default for files that omit the column."""
    path = _get_delivery_path(folder, spec)
    source_columns = spark.read.parquet(path, mergeSchema=True).columns
    required_columns = [
        "seq",
        "batch_id",
        *(c.name for c in spec.value_columns if not c.may_be_omitted),
    ]
    if missing := [name for name in required_columns if name not in source_columns]:
        raise ValueError(
            f"Delivery {spec.delivery} in {folder} lacks the columns {missing}."
        )
    schema = spec.delivery_schema
    for column in spec.value_columns:
        if column.required and column.may_be_omitted:
            # The Parquet reader applies this default per file and never replaces explicit nulls.
            schema[column.name].metadata = {
                "EXISTS_DEFAULT": default_value(column, now)
            }
    return spark.read.schema(schema).parquet(path)


def fingerprint_delivery(spark: SparkSession, folder: str, spec: TableSpec) -> str:
    """Return a content-based id, so a restarted job recognizes a moved or rewritten delivery."""
    df = read_delivery(spark, folder, spec)
    checksum = f"sum(CAST({row_hash(df.columns)} AS DECIMAL(20)))"
    count, total = df.selectExpr("count(*)", checksum).collect()[0]
    return f"delivery-{count}-{int(total or 0) % 2**64:016x}"
