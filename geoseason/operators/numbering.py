"""Assign consecutive row numbers in sort order to a DataFrame of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoseason.functions.columns import ColumnOrName
from geoseason.operators.joins import materialised_lookup_join
from geoseason.sources.scratch import materialise


def numbered(df: DataFrame, column_name: str, *order_by: ColumnOrName) -> DataFrame:
    """Add `column_name`, a consecutive zero-based row number in the given sort order.

    Unlike a global `row_number`, this sorts range partitions in parallel, and only the partition
    sizes are processed in a single task.
    """
    id_columns = {
        "range": F.spark_partition_id(),
        column_name: F.monotonically_increasing_id(),
    }
    sorted_df = materialise(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted_df.groupBy("range").agg(
        F.count("*").alias("size"), F.max(column_name).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - 1 - F.col("last")
    with_offsets = materialised_lookup_join(
        sorted_df, partition_stats.select("range", offset.alias("offset")), ["range"]
    )
    return with_offsets.select(
        *df.columns, (F.col(column_name) + F.col("offset")).alias(column_name)
    )
