"""Size thresholds at which operators switch execution strategy. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows to broadcast. Rows have only a few numeric columns, so this is tens of megabytes.
BROADCAST_ROWS = Limit("spark.geoseason.broadcastRows", 1_000_000)
# Target number of rows per task for a single hot key.
ROWS_PER_SHARD = Limit("spark.geoseason.rowsPerShard", 50_000)
# Target number of graph edges held in memory per task.
EDGES_PER_TASK = Limit("spark.geoseason.edgesPerTask", 100_000)

# Maximum number of keys to salt. Any other key then has under a millionth of the rows.
HOT_KEYS = 1_000_000
# Maximum shards per key in a salted join; more would only replicate the other side further.
JOIN_SHARDS = 10_000
# Maximum file splits whose starting line numbers are broadcast; 500 TB of text at 128 MB each.
BROADCAST_SPLITS = 4_000_000

# Maximum centres compared inline in generated code; larger sets use a tree search.
INLINE_CENTRES = 256
# Maximum model fits that share one scan; more fits require multiple scans.
JOINT_FITS = 1024
# Approximate number of clusters or cells per broadcast batch that all others are scored against.
RIVALS_AT_ONCE = 500_000
# Number of lines buffered in memory while writing a result file.
LINES_AT_ONCE = 100_000
# Maximum sample size ranked in a single task; larger samples use a distributed sort.
DRAWS_PER_TASK = 1024
