"""DuckDB reference SQL for the jobs in `maintenance`."""

from geoseason.plans.fitting_sql import SEASONAL_GEOMETRY, KMEANS_3D
from geoseason.plans.inputs_sql import (
    DATED_LINES,
    DATED_PHOTOS,
    PARSED_LINES,
    PHOTOS,
    GEOTAGGED_LINES,
    SEASON,
    select_bounds,
    encode_features,
    label,
    nearest,
    scale_coordinates,
    scaled_units,
    unscale_coordinates,
)

_UNINTERRUPTED_FIT = SEASONAL_GEOMETRY.fit(
    encode_features(DATED_LINES), "FROM centres_3d"
)
_NEW_POINTS = f"SELECT *, {SEASON} AS season FROM ({scale_coordinates(DATED_LINES, DATED_PHOTOS)})"

HOTSPOTS_3D_RESUME = f"""
    SELECT cluster_id, latitude, longitude, season, {label("season")} AS season_label, n,
        iterations, converged
    FROM ({unscale_coordinates(_UNINTERRUPTED_FIT, DATED_LINES)})
"""

SCORE_NEW_FILES_3D = f"""
    SELECT file_id, line_no, photo_id, cluster_id, distance,
        latitude < lat_min OR latitude > lat_max OR longitude < lon_min OR longitude > lon_max
            AS outside_bounds
    FROM ({nearest(_NEW_POINTS, KMEANS_3D, scaled_units("p", "c"))}), ({select_bounds(DATED_PHOTOS)})
"""

MERGE_PHOTO_UPDATES = f"""
    WITH archive AS (
        SELECT DISTINCT ON (photo_id) * FROM ({PHOTOS})
        ORDER BY photo_id, received_at DESC, taken_at DESC NULLS LAST, latitude DESC, longitude DESC
    ), updates AS (
        SELECT DISTINCT ON (photo_id) * FROM ({GEOTAGGED_LINES})
        ORDER BY photo_id, received_at DESC, file_id DESC, line_no DESC
    )
    SELECT photo_id, u.latitude, u.longitude, u.taken_at,
        CASE WHEN a.latitude IS NULL THEN 'inserted'
             WHEN a.latitude = u.latitude AND a.longitude = u.longitude
                  AND a.taken_at IS NOT DISTINCT FROM u.taken_at THEN 'unchanged'
             ELSE 'updated' END AS action
    FROM updates u LEFT JOIN archive a USING (photo_id)
    UNION ALL
    SELECT photo_id, latitude, longitude, taken_at, 'unchanged'
    FROM archive ANTI JOIN updates USING (photo_id)
"""

_RESCALED_CENTRES = scale_coordinates(
    f"SELECT cluster_id, latitude, longitude, season FROM ({unscale_coordinates('FROM old', DATED_PHOTOS)})",
    "FROM merged",
)
_MERGED_ON_OLD_SCALE = f"SELECT *, {SEASON} AS season FROM ({scale_coordinates('FROM merged', DATED_PHOTOS)})"

REFRESH_HOTSPOTS_3D = f"""
    WITH merged AS MATERIALIZED (FROM ({MERGE_PHOTO_UPDATES}) WHERE taken_at IS NOT NULL),
    old AS MATERIALIZED ({KMEANS_3D}),
    new AS MATERIALIZED ({SEASONAL_GEOMETRY.fit(encode_features("FROM merged"), _RESCALED_CENTRES)}),
    moves AS MATERIALIZED (
        SELECT a.cluster_id AS was, b.cluster_id AS now
        FROM ({nearest(_MERGED_ON_OLD_SCALE, "FROM old", scaled_units("p", "c"))}) a
        JOIN ({nearest(encode_features("FROM merged"), "FROM new", scaled_units("p", "c"))}) b
            USING (photo_id)
    )
    SELECT cluster_id, latitude, longitude, c.season, {label("c.season")} AS season_label,
        (SELECT count(*) FROM moves WHERE was = old.cluster_id) AS n_before,
        (SELECT count(*) FROM moves WHERE now = old.cluster_id) AS n,
        (SELECT count(*) FROM moves WHERE was = now AND now = old.cluster_id) AS n_stayed, outcome.*
    FROM old LEFT JOIN ({unscale_coordinates("FROM new", "FROM merged")}) c USING (cluster_id),
        (SELECT DISTINCT iterations, converged FROM new) outcome
"""

QUARANTINE_LINES = f"""
    SELECT file_id, line_no, line,
        CASE WHEN line_no = 1 THEN 'header'
             WHEN line = '' THEN 'empty'
             WHEN n_fields NOT IN (3, 4) THEN 'field_count'
             WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_number'
             WHEN latitude = 0 OR longitude = 0 THEN 'zero_coordinate'
             WHEN NOT placed THEN 'out_of_range'
             WHEN n_fields = 3 THEN 'no_time'
             ELSE 'bad_time' END AS reason,
        placed AND line_no <> 1 AS kept_2d
    FROM ({PARSED_LINES}) ANTI JOIN ({DATED_LINES}) USING (file_id, line_no)
"""
