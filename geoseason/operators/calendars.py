"""Aggregate photos by capture time: day of year, month and year over year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import metres_between, zero_below_noise_floor
from geoseason.functions.seasons import DAYS_IN_LEAP_YEAR, day_index, day_label


def season_calendar(photos: DataFrame) -> DataFrame:
    """Count photos, years with photos, and photos in a centred 7-day window for all 366 days."""
    date_counts = photos.groupBy(F.col("taken_at").cast("date").alias("date")).agg(
        F.count("*")
    )
    day_spine = photos.sparkSession.range(DAYS_IN_LEAP_YEAR).select(
        F.col("id").cast("int"), F.lit(0)
    )
    day_counts = (
        date_counts.withColumn("date", day_index("date"))
        .union(day_spine)
        .toDF("day", "n")
    )
    is_same_day = F.col("offset") == 0
    return (
        day_counts.withColumn("offset", F.explode(F.sequence(F.lit(-3), F.lit(3))))
        .groupBy(
            F.pmod(F.col("day") + F.col("offset"), F.lit(DAYS_IN_LEAP_YEAR)).alias(
                "day_index"
            )
        )
        .agg(
            F.sum(F.when(is_same_day, F.col("n"))).alias("n"),
            F.count_if(is_same_day & (F.col("n") > 0)).alias("n_years"),
            F.sum("n").alias("n_week"),
        )
        .select(
            "day_index",
            day_label("day_index").alias("day_label"),
            "n",
            "n_years",
            "n_week",
        )
    )


def month_profile(members: DataFrame) -> DataFrame:
    """Return each hotspot's photo count, share and `lift` over all photos for all 12 months."""
    counts = members.groupBy("cluster_id", F.month("taken_at").alias("month")).count()
    counts_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    monthly_stats = (
        counts.groupBy("cluster_id")
        .agg(counts_by_month.alias("by_month"), F.sum("count").alias("members"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("n", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)))
        .withColumn("share", F.col("n") / F.col("members"))
    )
    month_window = Window.partitionBy("month")
    baseline_share = F.sum("n").over(month_window) / F.sum("members").over(month_window)
    lift = F.try_divide("share", baseline_share)
    return monthly_stats.select("cluster_id", "month", "n", "share", lift.alias("lift"))


def yearly_drift(members: DataFrame) -> DataFrame:
    """Compare each hotspot's yearly size and centroid with its previous year that has photos."""
    yearly_stats = members.groupBy("cluster_id", F.year("taken_at").alias("year")).agg(
        F.count("*").alias("n"),
        *(F.avg(axis).alias(axis) for axis in COORDINATE_COLUMNS),
    )
    window = Window.partitionBy("cluster_id").orderBy("year")
    previous_centroid = tuple(F.lag(axis).over(window) for axis in COORDINATE_COLUMNS)
    return yearly_stats.withColumns(
        {
            "previous_year": F.lag("year").over(window),
            "n_change": F.col("n") - F.lag("n").over(window),
            "shift_m": zero_below_noise_floor(
                metres_between(previous_centroid, COORDINATE_COLUMNS)
            ),
        }
    )


def peak_window(members: DataFrame, days: int = 30) -> DataFrame:
    """Find each hotspot's `days`-day window with the most photos; ties go to the earliest.

    The earliest peak window starts on day 0 or ends on a day with photos, so only those windows
    are evaluated. The first days of the year are repeated after the last one, so that windows can
    wrap around the year boundary.
    """
    if not 1 <= days <= DAYS_IN_LEAP_YEAR:
        raise ValueError(f"A window has 1 to {DAYS_IN_LEAP_YEAR} days.")
    first_end = days - 1
    day = F.col("day")
    n = F.col("count")
    counts = members.groupBy("cluster_id", day_index("taken_at").alias("day")).count()
    entries = F.array(
        *(
            F.struct(end.alias("end"), photo_count.alias("photos"))
            for end, photo_count in (
                (day, n),
                (day + DAYS_IN_LEAP_YEAR, n),
                (F.lit(first_end), F.lit(0)),
            )
        )
    )
    required_entries = F.slice(entries, 1, F.when(day < first_end, 3).otherwise(1))
    window = Window.partitionBy("cluster_id").orderBy("end").rangeBetween(-first_end, 0)
    end = F.col("end")
    return (
        counts.select("cluster_id", F.inline(required_entries))
        .withColumn("inside", F.when(end >= first_end, F.sum("photos").over(window)))
        .groupBy("cluster_id")
        .agg(
            F.sum(F.when(end < DAYS_IN_LEAP_YEAR, F.col("photos"))).alias("n"),
            F.max_by(end - first_end, F.struct("inside", -end)).alias("start_day"),
            F.max("inside").alias("n_in_window"),
        )
    )
