"""DuckDB reference queries for the jobs in `assignment`."""

from geoseason.plans.inputs_sql import (
    LABELLED_POINTS,
    MEMBERS,
    PHOTOS,
    SEASONAL_MEMBERS,
    encode_features,
    metres,
    nearest,
    scaled_units,
)

_SCALED_POINTS = encode_features(f"{LABELLED_POINTS} AND taken_at IS NOT NULL")
_STORED_ASSIGNMENTS = (
    f"SELECT * RENAME (cluster_id AS stored_id) FROM ({LABELLED_POINTS})"
)

GEO_DISTANCE = f"""
    SELECT point_id, cluster_id, {metres("p", "c")} AS distance_m
    FROM ({LABELLED_POINTS}) p LEFT JOIN centres_2d c USING (cluster_id)
"""

NEAREST_CENTROID_2D = f"""
    SELECT photo_id, latitude, longitude, cluster_id, distance AS distance_m FROM ({MEMBERS})
"""

NEAREST_CENTROID_3D = f"""
    SELECT photo_id, latitude, longitude, taken_at, cluster_id, distance FROM ({SEASONAL_MEMBERS})
"""

NEAREST_FINE_CENTRE = f"""
    SELECT photo_id, latitude, longitude, cluster_id, distance AS distance_m
    FROM ({nearest(PHOTOS, "FROM fine_centres")})
"""

GROUP_MEANS_2D = f"""
    SELECT cluster_id, count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM ({LABELLED_POINTS}) GROUP BY cluster_id
"""

GROUP_MEANS_3D = f"""
    WITH means AS (
        SELECT cluster_id, count(*) AS n, avg(lat_s) AS lat_s, avg(lon_s) AS lon_s,
            avg(season) AS season, avg(cos(season * pi() / 50)) AS x,
            avg(sin(season * pi() / 50)) AS y
        FROM ({_SCALED_POINTS}) GROUP BY cluster_id
    )
    SELECT * EXCLUDE (x, y),
        if(sqrt(x * x + y * y) < 1e-9, NULL, fmod(atan2(y, x) * 50 / pi(), 100)) AS circular_season,
        sqrt(x * x + y * y) AS concentration
    FROM means
"""

SEASONAL_DISTANCE = f"""
    SELECT point_id, cluster_id, {scaled_units("p", "c")} AS distance
    FROM ({_SCALED_POINTS}) p
    JOIN (SELECT * REPLACE (circular_season AS season) FROM ({GROUP_MEANS_3D})) c USING (cluster_id)
"""

AUDIT_ASSIGNMENTS = f"""
    SELECT point_id, stored_id AS cluster_id, p.cluster_id AS nearest_id,
        {metres("p", "c")} AS stored_distance_m, distance AS nearest_distance_m
    FROM ({nearest(_STORED_ASSIGNMENTS, "FROM centres_2d")}) p
    LEFT JOIN centres_2d c ON c.cluster_id = stored_id
    WHERE stored_id <> p.cluster_id
"""
