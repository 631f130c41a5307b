"""DuckDB reference SQL for the jobs in `fitting`, with k-means implemented as a recursive CTE."""

from collections.abc import Callable
from dataclasses import dataclass

from geoseason.plans.inputs_sql import (
    DATED_PHOTOS,
    MEMBERS,
    PHOTOS,
    GEOTAGGED_LINES,
    PLACES,
    encode_features,
    metres,
    scaled_units,
)


@dataclass(frozen=True)
class SqlGeometry:
    """SQL for the distance between two rows and the per-axis update of centroid `c` from members `m`."""

    distance: Callable[[str, str], str]
    means: dict[str, str]
    threshold: int

    def steps(self, points_sql: str, seeds_sql: str, percent_kept: int = 100) -> str:
        """Build a query for the centroids at every iteration. Points and seeds are joined on `fit`."""
        axes = ", ".join(self.means)
        centroid_fields = ", ".join(
            f"{axis}: {mean}" for axis, mean in self.means.items()
        )
        return f"""
            WITH RECURSIVE points AS MATERIALIZED (
                SELECT fit, {axes}, count(*) AS w FROM ({points_sql}) GROUP BY ALL
            ), steps AS (
                SELECT fit, cluster_id::BIGINT AS cluster_id, {axes}, 0::BIGINT AS n,
                    0::DOUBLE AS shift, 0 AS iterations, false AS converged
                FROM ({seeds_sql})
                UNION ALL (
                    WITH joined AS (
                        SELECT p.*, arg_min(c, ({self.distance("p", "c")}, c.cluster_id)) AS c,
                            min({self.distance("p", "c")}) AS distance
                        FROM points p JOIN steps c ON c.fit = p.fit
                        WHERE NOT c.converged AND c.iterations < 20 GROUP BY ALL
                    ), kept AS (
                        SELECT * FROM joined
                        QUALIFY sum(w) OVER (PARTITION BY fit ORDER BY distance DESC) * 100
                            > sum(w) OVER (PARTITION BY fit) * {100 - percent_kept}
                    ), moved AS (
                        SELECT fit, c, {{{centroid_fields}}} AS target, sum(w) AS n
                        FROM kept m GROUP BY fit, c
                    )
                    SELECT fit, c.cluster_id, target.*, n, {self.distance("c", "target")} AS moved,
                        c.iterations + 1, max(moved) OVER (PARTITION BY fit) <= {self.threshold}
                    FROM moved AS centres
                )
            )
            SELECT * FROM steps
        """

    def fits(self, points_sql: str, seeds_sql: str, percent_kept: int = 100) -> str:
        """Build a query for the final centroids of each fit."""
        return f"""
            SELECT * EXCLUDE (shift) FROM ({self.steps(points_sql, seeds_sql, percent_kept)})
            WHERE converged OR iterations = 20
        """

    def fit(self, points_sql: str, seeds_sql: str, percent_kept: int = 100) -> str:
        """Build a query for the final centroids of a single fit."""
        fits_sql = self.fits(
            _as_single_fit(points_sql), _as_single_fit(seeds_sql), percent_kept
        )
        return f"SELECT * EXCLUDE (fit) FROM ({fits_sql})"


def _as_single_fit(rows_sql: str) -> str:
    return f"SELECT 0 AS fit, * FROM ({rows_sql})"


def _weighted_mean(expr: str) -> str:
    return f"sum(w * ({expr})) / sum(w)"


def _great_circle_distance(a: str, b: str) -> str:
    lat_term, lon_term = (
        f"pow(sin(radians({a}.{axis} - {b}.{axis}) / 2), 2)"
        for axis in ("latitude", "longitude")
    )
    haversine = f"{lat_term} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {lon_term}"
    return f"2 * 6371000 * asin(least(1, sqrt({haversine})))"


_MEAN_X = _weighted_mean("cos(radians(m.latitude)) * cos(radians(m.longitude))")
_MEAN_Y = _weighted_mean("cos(radians(m.latitude)) * sin(radians(m.longitude))")
_MEAN_Z = _weighted_mean("sin(radians(m.latitude))")
_MEAN_SEASON_OFFSET = _weighted_mean("fmod(m.season - c.season + 50, 100) - 50")

FLAT_GEOMETRY = SqlGeometry(
    metres,
    {axis: _weighted_mean(f"m.{axis}") for axis in ("latitude", "longitude")},
    20,
)
SEASONAL_GEOMETRY = SqlGeometry(
    scaled_units,
    {
        "lat_s": _weighted_mean("m.lat_s"),
        "lon_s": _weighted_mean("m.lon_s"),
        "season": f"fmod(any_value(c.season) + {_MEAN_SEASON_OFFSET}, 100)",
    },
    1,
)
GLOBE_GEOMETRY = SqlGeometry(
    _great_circle_distance,
    {
        "latitude": f"degrees(atan2({_MEAN_Z}, sqrt(pow({_MEAN_X}, 2) + pow({_MEAN_Y}, 2))))",
        "longitude": f"coalesce(nullif(degrees(atan2({_MEAN_Y}, {_MEAN_X})), -180), 180)",
    },
    20,
)

_STEPS_2D = FLAT_GEOMETRY.steps(
    _as_single_fit(PHOTOS), _as_single_fit("FROM centres_2d")
)
_STEPS_3D = SEASONAL_GEOMETRY.steps(
    _as_single_fit(encode_features(DATED_PHOTOS)), _as_single_fit("FROM centres_3d")
)

REFINE_CENTROIDS_2D = f"""
    SELECT cluster_id, latitude, longitude, n, shift AS shift_m, converged
    FROM ({_STEPS_2D}) WHERE iterations = 1
"""

REFINE_CENTROIDS_3D = (
    f"SELECT * EXCLUDE (fit, iterations) FROM ({_STEPS_3D}) WHERE iterations = 1"
)

CONVERGED_2D = f"""
    SELECT count(*) AS centres, count(*) FILTER (shift_m > 20) AS moving,
        max(shift_m) AS max_shift_m, converged
    FROM ({REFINE_CENTROIDS_2D}) GROUP BY converged
"""

CONVERGED_3D = f"""
    SELECT count(*) AS centres, count(*) FILTER (shift > 1) AS moving, max(shift) AS max_shift,
        converged
    FROM ({REFINE_CENTROIDS_3D}) GROUP BY converged
"""

KMEANS_2D = FLAT_GEOMETRY.fit(PHOTOS, "FROM centres_2d")

KMEANS_3D = SEASONAL_GEOMETRY.fit(encode_features(DATED_PHOTOS), "FROM centres_3d")

KMEANS_GLOBE = GLOBE_GEOMETRY.fit(PHOTOS, "FROM centres_2d")

KMEANS_FINE = FLAT_GEOMETRY.fit(PHOTOS, "FROM fine_centres")

WRITE_CENTROIDS_2D = f"SELECT latitude, longitude FROM ({KMEANS_2D})"

KMEANS_TRIMMED = f"""
    SELECT cluster_id, latitude, longitude, n,
        ((SELECT count(*) FROM ({PHOTOS})) - sum(n) OVER ())::BIGINT AS trimmed,
        iterations, converged
    FROM ({FLAT_GEOMETRY.fit(PHOTOS, "FROM centres_2d", percent_kept=99)})
"""

_ASSIGNMENTS_PER_STEP = f"""
    SELECT c.iterations + 1 AS iterations, p.*, min({metres("p", "c")}) AS distance,
        arg_min(c.cluster_id, ({metres("p", "c")}, c.cluster_id)) AS cluster_id
    FROM ({PLACES}) p, history c GROUP BY ALL
"""

KMEANS_TRACE_2D = f"""
    WITH history AS MATERIALIZED ({_STEPS_2D}), members AS (
        SELECT *, lag(cluster_id) OVER (PARTITION BY latitude, longitude ORDER BY iterations) AS was
        FROM ({_ASSIGNMENTS_PER_STEP})
    ), moves AS (
        SELECT iterations, converged, count(*) AS centres, max(shift) AS largest
        FROM history GROUP BY ALL
    )
    SELECT iterations AS iteration, centres, sum(n * distance * distance) AS cost,
        sum(n * (was <> cluster_id)::INT)::BIGINT AS reassigned,
        if(largest < 0.01, 0, largest) AS max_shift_m, converged
    FROM members JOIN moves USING (iterations) GROUP BY ALL
"""

KMEANS_DISTINCT_PLACES = f"""
    WITH history AS MATERIALIZED ({FLAT_GEOMETRY.steps(_as_single_fit(PLACES), _as_single_fit("FROM centres_2d"))})
    SELECT cluster_id, c.latitude, c.longitude, c.n AS places, sum(m.n)::BIGINT AS n,
        iterations, converged
    FROM history c JOIN ({_ASSIGNMENTS_PER_STEP}) m USING (iterations, cluster_id)
    WHERE converged OR iterations = 20 GROUP BY ALL
"""

_MONTHLY_FITS = FLAT_GEOMETRY.fits(
    f"SELECT month(taken_at) AS fit, * FROM ({DATED_PHOTOS})",
    "SELECT unnest(range(1, 13)) AS fit, * FROM centres_2d",
)

KMEANS_PER_MONTH = f"SELECT fit::INT AS month, * EXCLUDE (fit) FROM ({_MONTHLY_FITS})"

_POINTS_BY_PARENT = f"SELECT cluster_id AS fit, latitude, longitude FROM ({MEMBERS})"
_BUSIEST_PLACES = f"""
    SELECT *,
        row_number() OVER (PARTITION BY fit ORDER BY n DESC, latitude, longitude) - 1 AS cluster_id
    FROM (SELECT *, count(*) AS n FROM ({_POINTS_BY_PARENT}) GROUP BY ALL) QUALIFY cluster_id < 4
"""

SUB_HOTSPOTS = f"""
    SELECT fit AS parent_id, cluster_id::INT AS sub_id, latitude, longitude, n, iterations
    FROM ({FLAT_GEOMETRY.fits(_POINTS_BY_PARENT, _BUSIEST_PLACES)})
"""

CENTROID_SHIFT = f"""
    SELECT cluster_id,
        a.latitude AS old_latitude, a.longitude AS old_longitude, coalesce(a.n, 0) AS old_n,
        b.latitude AS new_latitude, b.longitude AS new_longitude, coalesce(b.n, 0) AS new_n,
        if({metres("a", "b")} < 0.01, 0, {metres("a", "b")}) AS shift_m,
        CASE WHEN b.n IS NULL THEN 'old_only' WHEN a.n IS NULL THEN 'new_only'
             WHEN shift_m <= 20 THEN 'settled' ELSE 'moved' END AS status
    FROM ({KMEANS_2D}) a
    FULL JOIN ({FLAT_GEOMETRY.fit(GEOTAGGED_LINES, "FROM centres_2d")}) b USING (cluster_id)
"""
