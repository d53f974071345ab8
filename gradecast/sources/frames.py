"""Small DataFrames built from driver-side values, such as coefficients and grids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from ``records`` as a local relation, converting NaN to null.

    Using Arrow gives the optimizer size statistics and avoids the Python tasks that a list of rows would launch.
    """
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*records, strict=True)) or [()] * len(schema)
    table = pa.table(
        [pa.array(column, from_pandas=True) for column in columns], names=schema.names
    )
    return spark.createDataFrame(table, schema)
