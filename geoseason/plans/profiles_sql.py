"""DuckDB SQL equivalents of the jobs in `profiles`."""

from geoseason.plans.inputs_sql import (
    DATED_MEMBERS,
    DATED_PHOTOS,
    MEMBERS,
    SEASONAL_MEMBERS,
    metres,
    nearest,
)

CLUSTER_MEMBERS_2D = f"""
    SELECT cluster_id, count(*) AS n, count(DISTINCT (latitude, longitude)) AS places,
        count(*) / sum(count(*)) OVER () AS share,
        avg(distance) AS mean_distance_m, max(distance) AS max_distance_m,
        min(latitude) AS lat_min, max(latitude) AS lat_max,
        min(longitude) AS lon_min, max(longitude) AS lon_max
    FROM ({MEMBERS}) GROUP BY cluster_id
"""

CLUSTER_MEMBERS_3D = f"""
    WITH gaps AS (
        SELECT cluster_id, p.lat_s - c.lat_s AS north, p.lon_s - c.lon_s AS east,
            fmod(p.season - c.season + 50, 100) - 50 AS later
        FROM ({SEASONAL_MEMBERS}) p JOIN centres_3d c USING (cluster_id)
    )
    SELECT cluster_id, count(*) AS n, min(later) AS min_offset, max(later) AS max_offset,
        sum(north * north) AS lat_cost, sum(east * east) AS lon_cost,
        sum(later * later) AS season_cost
    FROM gaps GROUP BY cluster_id
"""

COMPARE_2D_3D = f"""
    WITH seasonal AS (
        SELECT DISTINCT latitude, longitude, taken_at, cluster_id FROM ({SEASONAL_MEMBERS})
    ), counts AS (
        SELECT p.cluster_id AS cluster_2d, s.cluster_id AS cluster_3d, count(*) AS n
        FROM ({MEMBERS}) p LEFT JOIN seasonal s USING (latitude, longitude, taken_at) GROUP BY ALL
    )
    SELECT *, n / sum(n) OVER (PARTITION BY cluster_2d) AS share_of_2d,
        n / sum(n) OVER (PARTITION BY cluster_3d) AS share_of_3d
    FROM counts
"""

HOTSPOT_MONTH_PROFILE = f"""
    WITH counts AS (
        SELECT cluster_id, range::INT AS month, count(*) FILTER (month(taken_at) = range) AS n,
            count(*) AS members
        FROM ({DATED_MEMBERS}), range(1, 13) GROUP BY cluster_id, range
    )
    SELECT cluster_id, month, n, n / members AS share,
        share / nullif(sum(n) OVER (PARTITION BY month) / sum(n) OVER (), 0) AS lift
    FROM counts
"""

HOTSPOT_PEAK_WINDOW = f"""
    WITH windows AS (
        SELECT cluster_id, count(*) AS n, range::INT AS start_day,
            count(*) FILTER ((dayofyear(taken_at) - 1 - range + 366) % 366 < 30) AS n_in_window
        FROM ({nearest(DATED_PHOTOS, "FROM fine_centres")}), range(366) GROUP BY cluster_id, range
    )
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n_in_window DESC, start_day) = 1
"""

HOTSPOT_DRIFT = f"""
    WITH years AS (
        SELECT cluster_id, year(taken_at)::INT AS year, count(*) AS n,
            avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM ({DATED_MEMBERS}) GROUP BY ALL
    )
    SELECT b.*, a.year AS previous_year, b.n - a.n AS n_change,
        if({metres("a", "b")} < 0.01, 0, {metres("a", "b")}) AS shift_m
    FROM years b ASOF LEFT JOIN years a ON a.cluster_id = b.cluster_id AND b.year > a.year
"""

REPRESENTATIVE_PHOTOS = f"""
    WITH places AS (
        SELECT cluster_id, latitude, longitude, distance AS distance_m, count(*) AS n,
            min(photo_id) AS photo_id
        FROM ({MEMBERS}) GROUP BY ALL
    )
    SELECT cluster_id,
        row_number() OVER (PARTITION BY cluster_id ORDER BY distance_m, latitude, longitude)::INT
            AS rank,
        * EXCLUDE (cluster_id)
    FROM places QUALIFY rank <= 10
"""

OUTLIER_PHOTOS = f"""
    SELECT photo_id, latitude, longitude, cluster_id, distance AS distance_m,
        avg(distance) OVER hotspot + 3 * stddev_pop(distance) OVER hotspot AS limit_m
    FROM ({MEMBERS}) WINDOW hotspot AS (PARTITION BY cluster_id)
    QUALIFY distance > limit_m AND distance > min(distance) OVER hotspot
"""
