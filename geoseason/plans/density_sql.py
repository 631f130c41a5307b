"""DuckDB reference queries for the jobs in `density`."""

from geoseason.plans.inputs_sql import DATED_PHOTOS, PHOTOS, PLACES, metres


def _within_radius(left: str, right: str, radius_m: int) -> str:
    """Build a join condition that matches rows within `radius_m` metres of each other.

    The latitude range predicate is logically redundant but speeds up the join.
    """
    lat_margin = radius_m / 100_000
    in_lat_range = f"{right}.latitude BETWEEN {left}.latitude - {lat_margin} AND {left}.latitude + {lat_margin}"
    return f"{in_lat_range} AND {metres(left, right)} <= {radius_m}"


# Finds connected components by propagating the minimum node id. `links` must contain every edge in
# both directions and a self-loop for each node.
_COMPONENTS_CTE = """
    components(node, component) USING KEY (node) AS (
        SELECT a, min(b) FROM links GROUP BY a
        UNION ALL
        SELECT known.node, min(changed.component)
        FROM components changed JOIN links ON a = changed.node
        JOIN recurring.components known ON b = known.node
        WHERE changed.component < known.component GROUP BY known.node
    )
"""

TOP_PLACES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, latitude, longitude)::INT AS rank,
        latitude, longitude, count(*) AS n, count(DISTINCT photo_id) AS distinct_ids,
        count(DISTINCT taken_at::DATE) AS n_days, count(*) / sum(count(*)) OVER () AS share
    FROM ({PHOTOS}) GROUP BY latitude, longitude QUALIFY rank <= 100
"""

DENSITY_GRID = f"""
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS lat_cell,
        floor(longitude * cells_per_degree)::BIGINT AS lon_cell, count(*) AS n,
        avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM (SELECT *, unnest([1, 8, 64, 512]) AS cells_per_degree FROM ({PHOTOS})) GROUP BY 1, 2, 3
"""

PHOTOS_NEAR_CENTRES = f"""
    WITH near AS (
        SELECT cluster_id, {metres("c", "p")} AS distance
        FROM fine_centres c JOIN ({PHOTOS}) p ON {_within_radius("c", "p", 1000)}
    )
    SELECT cluster_id, count(*) FILTER (distance <= 250) AS n_250m, count(distance) AS n_1000m,
        avg(distance) AS mean_distance_m
    FROM fine_centres LEFT JOIN near USING (cluster_id) GROUP BY cluster_id
"""

DENSITY_PEAKS = f"""
    WITH RECURSIVE points AS MATERIALIZED ({PHOTOS}), walks AS (
        SELECT *, 0::BIGINT AS n, 0 AS iterations, false AS ended FROM fine_centres
        UNION ALL (
            WITH means AS (
                SELECT cluster_id, avg(p.latitude) AS latitude, avg(p.longitude) AS longitude,
                    count(*) AS n
                FROM walks w JOIN points p ON {_within_radius("w", "p", 1000)}
                WHERE NOT ended GROUP BY cluster_id
            )
            SELECT cluster_id, coalesce(m.latitude, w.latitude), coalesce(m.longitude, w.longitude),
                coalesce(m.n, 0), iterations + 1,
                coalesce({metres("w", "m")}, 0) <= 20 OR iterations + 1 = 20
            FROM walks w LEFT JOIN means m USING (cluster_id) WHERE NOT ended
        )
    )
    SELECT * EXCLUDE (ended) FROM walks WHERE ended
"""

DENSITY_HOTSPOTS = f"""
    WITH RECURSIVE places AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS node FROM ({PLACES})
    ), near AS MATERIALIZED (
        SELECT p.node AS a, q.node AS b, q.n, {metres("p", "q")} AS distance
        FROM places p JOIN places q ON {_within_radius("p", "q", 200)}
    ), core AS (
        SELECT a FROM near GROUP BY a HAVING sum(n) >= 20
    ), links AS MATERIALIZED (
        SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)
    ), {_COMPONENTS_CTE}, attached AS (
        SELECT a AS node, arg_min(b, (distance, b)) AS anchor FROM near WHERE b IN (FROM core)
        GROUP BY a
    )
    SELECT p.latitude, p.longitude, p.n,
        CASE WHEN anchor IS NULL THEN 'noise' WHEN anchor = p.node THEN 'core' ELSE 'border' END
            AS role,
        hotspot.latitude AS hotspot_latitude, hotspot.longitude AS hotspot_longitude
    FROM places p LEFT JOIN attached USING (node) LEFT JOIN components c ON c.node = anchor
    LEFT JOIN places hotspot ON hotspot.node = component
"""

PHOTO_EVENTS = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY taken_at, latitude, longitude) AS node
        FROM ({DATED_PHOTOS})
    ), links AS MATERIALIZED (
        SELECT p.node AS a, q.node AS b FROM points p JOIN points q
        ON q.taken_at BETWEEN p.taken_at - INTERVAL 1 HOUR AND p.taken_at + INTERVAL 1 HOUR
        WHERE {metres("p", "q")} <= 500
    ), {_COMPONENTS_CTE}
    SELECT min(taken_at) AS first_taken_at, arg_min(latitude, node) AS first_latitude,
        arg_min(longitude, node) AS first_longitude, max(taken_at) AS last_taken_at,
        count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM points JOIN components USING (node) GROUP BY component HAVING count(*) >= 10
"""

SIGNIFICANT_CELLS_3D = f"""
    WITH visits AS (
        SELECT DISTINCT latitude, longitude, month(taken_at) AS visited,
            floor(latitude * 64)::BIGINT AS lat_cell, floor(longitude * 64)::BIGINT AS lon_cell
        FROM ({DATED_PHOTOS})
    ), cells AS (
        SELECT lat_cell, lon_cell, month, count(*) FILTER (visited = month) AS places
        FROM visits, range(1, 13) months(month) GROUP BY ALL
    ), near AS (
        SELECT a.*, count(*) AS w, sum(b.places) AS t
        FROM cells a JOIN cells b
            ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1
            AND abs(a.lon_cell - b.lon_cell) <= 1 AND abs(a.month - b.month) IN (0, 1, 11)
        GROUP BY ALL
    )
    SELECT lat_cell, lon_cell, month, places, w AS near_cells, t AS near_places,
        (t - m * w) / (nullif(s, 0) * sqrt(w * (n - w) / (n - 1))) AS z,
        coalesce(z > 1.96, false) AS hot
    FROM near, (SELECT count(*) AS n, avg(places) AS m, stddev_pop(places) AS s FROM cells)
"""

NEIGHBOURING_PLACES = f"""
    WITH lists AS (
        SELECT a.latitude, a.longitude, min({{
            millimetres: round({metres("a", "b")} * 1000), latitude: b.latitude,
            longitude: b.longitude, metres: {metres("a", "b")}, n: b.n
        }}, 10) AS nearest
        FROM ({PLACES}) a JOIN ({PLACES}) b ON a <> b
        GROUP BY ALL
    )
    SELECT latitude, longitude, rank, link.latitude AS neighbour_latitude,
        link.longitude AS neighbour_longitude, link.metres AS distance_m, link.n AS neighbour_n
    FROM (SELECT *, generate_subscripts(nearest, 1) AS rank, unnest(nearest) AS link FROM lists)
"""
