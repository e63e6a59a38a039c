"""Published column lists and types of the query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shaped(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to its types."""
    schema = T.StructType.fromDDL(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
