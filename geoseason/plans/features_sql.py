"""DuckDB reference SQL for the jobs in `features`."""

from geoseason.plans.inputs_sql import (
    DATED_PHOTOS,
    PHOTOS,
    SEASON,
    YEAR_MS,
    select_bounds,
    encode_features,
    label,
    scale_coordinates,
    unscale_coordinates,
)

COORDINATE_BOUNDS = select_bounds(PHOTOS)

EXTREME_PHOTOS = f"""
    WITH candidates AS (
        SELECT *, unnest(['north', 'south', 'east', 'west']) AS direction,
            unnest([latitude, latitude, longitude, longitude]) AS bound,
            unnest([latitude, -latitude, longitude, -longitude]) AS outward
        FROM ({PHOTOS})
    )
    SELECT direction, bound, count(*) OVER (PARTITION BY direction, bound) AS n_at_bound,
        photo_id, latitude, longitude
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY direction ORDER BY outward DESC, photo_id, latitude, longitude
    ) = 1
"""

MINMAX_SCALE = f"SELECT photo_id, latitude, longitude, lat_s, lon_s FROM ({scale_coordinates(PHOTOS, PHOTOS)})"

MINMAX_UNSCALE = (
    f"SELECT photo_id, lat_s, lon_s, latitude, longitude FROM ({MINMAX_SCALE})"
)

TIME_OF_YEAR = f"""
    SELECT photo_id, taken_at, {YEAR_MS} AS year_ms, {SEASON} AS season FROM ({DATED_PHOTOS})
"""

SEASON_LABEL = f"""
    SELECT photo_id, taken_at, season, {label("season")} AS season_label FROM ({TIME_OF_YEAR})
"""

SCALE_FEATURES = (
    f"SELECT * EXCLUDE (received_at) FROM ({encode_features(DATED_PHOTOS)})"
)

WRITE_CENTROIDS_3D = f"""
    SELECT cluster_id, latitude, longitude, {label("season")} AS season_label
    FROM ({unscale_coordinates("FROM centres_3d", DATED_PHOTOS)})
"""

SEASON_CALENDAR = f"""
    WITH days AS (
        SELECT range::INT AS day_index, count(taken_at) AS n,
            count(DISTINCT year(taken_at)) AS n_years
        FROM range(366) LEFT JOIN ({DATED_PHOTOS}) ON range = dayofyear(taken_at) - 1
        GROUP BY ALL
    )
    SELECT d.day_index, strftime(DATE '1970-01-01' + d.day_index, '%-d %B') AS day_label,
        d.n, d.n_years, sum(w.n)::BIGINT AS n_week
    FROM days d JOIN days w ON (w.day_index - d.day_index + 369) % 366 <= 6
    GROUP BY ALL
"""
