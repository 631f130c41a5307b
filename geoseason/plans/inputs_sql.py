"""DuckDB SQL for the inputs and formulas shared by the other `_sql` modules.

The SQL is a brute-force reference implementation that compares every point with every centroid. It
is intended for validating results on small datasets.
"""

# Check for NaN explicitly: file statistics omit NaN, and DuckDB skips range checks they satisfy.
VALID_COORDINATES = """
    isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND latitude <> 0 AND longitude <> 0
"""

PHOTOS = f"SELECT * FROM photos WHERE {VALID_COORDINATES}"
DATED_PHOTOS = f"{PHOTOS} AND taken_at IS NOT NULL"
PLACES = f"SELECT latitude, longitude, count(*) AS n FROM ({PHOTOS}) GROUP BY ALL"
LABELLED_POINTS = f"SELECT * FROM labelled_points WHERE {VALID_COORDINATES} AND cluster_id IS NOT NULL"

YEAR_MS = "date_diff('microsecond', date_trunc('year', taken_at)::TIMESTAMP, taken_at) // 1000"
SEASON = f"100::DOUBLE * ({YEAR_MS}) / 31622399000"

NUMBER_PATTERN = r"^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*$"
TIME_PATTERN = r"^[ \t]*\d{1,4}:\d{1,2}:\d{1,2} +\d{1,2}:\d{1,2}:\d{1,2}(\D|$)"

PARSED_LINES = f"""
    WITH split AS (
        SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM photo_lines
    ), typed AS (
        SELECT * EXCLUDE (fields), len(fields) AS n_fields, fields[1] AS photo_id,
            fields[2] AS latitude_text, fields[3] AS longitude_text, fields[4] AS time_text,
            try_cast(regexp_extract(fields[2], '{NUMBER_PATTERN}', 1) AS DOUBLE) AS latitude,
            try_cast(regexp_extract(fields[3], '{NUMBER_PATTERN}', 1) AS DOUBLE) AS longitude,
            regexp_extract_all(regexp_extract(fields[4], '{TIME_PATTERN}'), '[0-9]+')::INT[] AS t
        FROM split
    ), rolled AS (
        SELECT *, make_date(t[1], 1, 1) + to_months(t[2] - 1) + to_days(t[3] - 1)
            + to_hours(if(t[4] = 24, 0, t[4])) + to_minutes(t[5]) + to_seconds(t[6]) AS rolled
        FROM typed
    )
    SELECT * EXCLUDE (rolled),
        CASE WHEN t[1] > 0 AND year(rolled) BETWEEN 1 AND 9999 THEN rolled END AS taken_at,
        coalesce(n_fields IN (3, 4) AND {VALID_COORDINATES}, false) AS placed
    FROM rolled
"""
GEOTAGGED_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE line_no <> 1 AND placed"
DATED_LINES = f"{GEOTAGGED_LINES} AND n_fields = 4 AND taken_at IS NOT NULL"


def metres(a: str, b: str) -> str:
    """Return SQL for the equirectangular distance between two rows with `latitude` and `longitude`."""
    cos_mean_lat = f"cos(radians(({a}.latitude + {b}.latitude) / 2))"
    delta_x = f"radians({b}.longitude - {a}.longitude) * {cos_mean_lat}"
    return f"6371000 * sqrt(pow({delta_x}, 2) + pow(radians({b}.latitude - {a}.latitude), 2))"


def scaled_units(a: str, b: str) -> str:
    """Return SQL for the distance between two rows with `lat_s`, `lon_s` and a cyclic `season`."""
    season_diff = f"abs({a}.season - {b}.season)"
    spatial_distance_sq = (
        f"pow({a}.lat_s - {b}.lat_s, 2) + pow({a}.lon_s - {b}.lon_s, 2)"
    )
    return f"sqrt({spatial_distance_sq} + pow(least({season_diff}, 100 - {season_diff}), 2))"


def label(season: str, rounding_fn: str = "round") -> str:
    """Return SQL formatting a season as a date without a year; `rounding_fn` rounds to whole ms."""
    timestamp = f"epoch_ms({rounding_fn}({season} / 100 * 31622399000)::BIGINT)"
    return f"strftime({timestamp}, '%-d %B %H:%M:%S')"


def select_bounds(photos_sql: str) -> str:
    """Build a query for the photos' coordinate bounds: one row, or none if the input is empty."""
    return f"""
        SELECT min(latitude) AS lat_min, max(latitude) AS lat_max,
            min(longitude) AS lon_min, max(longitude) AS lon_max, count(*) AS n
        FROM ({photos_sql}) HAVING count(*) > 0
    """


def scale_coordinates(rows_sql: str, photos_sql: str) -> str:
    """Build a query that adds `lat_s` and `lon_s`, min-max scaled to the bounds of `photos_sql`."""
    return f"""
        SELECT r.*,
            if(lat_max = lat_min, 0, 100 * (latitude - lat_min) / (lat_max - lat_min)) AS lat_s,
            if(lon_max = lon_min, 0, 100 * (longitude - lon_min) / (lon_max - lon_min)) AS lon_s
        FROM ({rows_sql}) r, ({select_bounds(photos_sql)})
    """


def unscale_coordinates(rows_sql: str, photos_sql: str) -> str:
    """Build a query that restores `latitude` and `longitude` using the bounds of `photos_sql`."""
    return f"""
        SELECT r.*, lat_s * (lat_max - lat_min) / 100 + lat_min AS latitude,
            lon_s * (lon_max - lon_min) / 100 + lon_min AS longitude
        FROM ({rows_sql}) r, ({select_bounds(photos_sql)})
    """


def encode_features(photos_sql: str) -> str:
    """Build a query that scales dated photos to their own bounds and adds time-of-year features."""
    return f"SELECT *, {YEAR_MS} AS year_ms, {SEASON} AS season FROM ({scale_coordinates(photos_sql, photos_sql)})"


def nearest(
    points_sql: str, centroids_sql: str, distance_expr: str = metres("p", "c")
) -> str:
    """Build a query that adds the `cluster_id` of and `distance` to each point's nearest centroid."""
    return f"""
        SELECT * EXCLUDE (serial, best), best.cluster_id, best.distance FROM (
            SELECT p.*, min({{distance: {distance_expr}, cluster_id: c.cluster_id}}) AS best
            FROM (SELECT *, row_number() OVER () AS serial FROM ({points_sql})) p, ({centroids_sql}) c
            GROUP BY ALL
        )
    """


MEMBERS = nearest(PHOTOS, "FROM centres_2d")
DATED_MEMBERS = nearest(DATED_PHOTOS, "FROM centres_2d")
SEASONAL_MEMBERS = nearest(
    encode_features(DATED_PHOTOS), "FROM centres_3d", scaled_units("p", "c")
)
