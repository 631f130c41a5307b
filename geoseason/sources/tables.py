"""Input table schemas and readers, and helpers to create and collect small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PHOTO_COLUMNS = ("photo_id", "latitude", "longitude", "taken_at")
PHOTO_DDL = "photo_id string, latitude double, longitude double, taken_at timestamp_ntz"
LINE_KEY = ("file_id", "line_no")
LINE_KEY_DDL = "file_id bigint, line_no bigint"

SCHEMAS = {
    "photo_lines": f"{LINE_KEY_DDL}, received_at timestamp_ntz, line string",
    "photos": f"{PHOTO_DDL}, received_at timestamp_ntz",
    "labelled_points": (
        "point_id bigint, cluster_id bigint, latitude double, longitude double, "
        "taken_at timestamp_ntz"
    ),
    "centres_2d": "cluster_id bigint, latitude double, longitude double",
    "centres_3d": "cluster_id bigint, lat_s double, lon_s double, season double",
    "start_sets": (
        "set_id bigint, cluster_id bigint, latitude double, longitude double, season double"
    ),
    "fine_centres": "cluster_id bigint, latitude double, longitude double",
}


class TooManyRowsError(ValueError):
    """Raised when a DataFrame has too many rows to collect to the driver."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as model centres, via Arrow so scans need no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooManyRowsError` if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit} {description}.")
    return rows
