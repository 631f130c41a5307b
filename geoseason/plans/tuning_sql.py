"""DuckDB SQL equivalents of the jobs in `tuning`."""

from geoseason.plans.fitting_sql import FLAT_GEOMETRY, SEASONAL_GEOMETRY, SqlGeometry
from geoseason.plans.inputs_sql import (
    DATED_PHOTOS,
    MEMBERS,
    PHOTOS,
    encode_features,
    label,
    metres,
    scale_coordinates,
    unscale_coordinates,
)

_STARTS = "SELECT set_id AS fit, * FROM start_sets"
_RESTARTS = f"{_STARTS} QUALIFY count(*) OVER (PARTITION BY set_id) = 16"


def _build_fit_ctes(geometry: SqlGeometry, points_sql: str, seeds_sql: str) -> str:
    """Build CTEs for each initialisation's final centres (`fits`), `members` and `costs`."""
    numbered_sql = f"SELECT *, row_number() OVER () AS serial FROM ({points_sql})"
    points_per_fit_sql = (
        f"SELECT * FROM numbered, (SELECT DISTINCT fit FROM ({seeds_sql}))"
    )
    distance = geometry.distance("p", "c")
    return f"""
        numbered AS MATERIALIZED ({numbered_sql}),
        fits AS MATERIALIZED ({geometry.fits(points_per_fit_sql, seeds_sql)}),
        members AS (
            SELECT fit, serial, arg_min(cluster_id, ({distance}, cluster_id)) AS cluster_id,
                pow(min({distance}), 2) AS cost
            FROM numbered p, fits c GROUP BY ALL
        ),
        costs AS (SELECT fit, sum(cost) AS cost FROM members GROUP BY fit)
    """


ELBOW_CURVE_2D = f"""
    WITH {_build_fit_ctes(FLAT_GEOMETRY, PHOTOS, _STARTS)},
    sizes AS (SELECT set_id AS fit, count(*) AS k FROM start_sets GROUP BY set_id)
    SELECT fit AS set_id, k, count(*) AS centres, iterations, converged, cost
    FROM fits JOIN costs USING (fit) JOIN sizes USING (fit) GROUP BY ALL
"""

BEST_OF_RESTARTS_3D = f"""
    WITH {_build_fit_ctes(SEASONAL_GEOMETRY, encode_features(DATED_PHOTOS), scale_coordinates(_RESTARTS, DATED_PHOTOS))},
    winner AS (FROM costs QUALIFY cost <= min(cost) OVER () * (1 + 1e-9) ORDER BY fit LIMIT 1)
    SELECT cluster_id, latitude, longitude, season, {label("season")} AS season_label, n,
        fit AS set_id, cost
    FROM ({unscale_coordinates("FROM fits", DATED_PHOTOS)}) JOIN winner USING (fit)
"""

RESTART_STABILITY = f"""
    WITH {_build_fit_ctes(FLAT_GEOMETRY, PHOTOS, _RESTARTS)},
    shared AS (
        SELECT a.fit AS set_a, b.fit AS set_b, a.cluster_id AS in_a, b.cluster_id AS in_b,
            count(*) AS n
        FROM members a JOIN members b ON a.serial = b.serial AND a.fit < b.fit GROUP BY ALL
    ), of_both AS (
        SELECT set_a, set_b, count(*) AS cells, sum(n) AS total, sum(n * (n - 1) / 2) AS pairs
        FROM shared GROUP BY ALL
    ), of_a AS (
        SELECT set_a, set_b, sum(largest) AS pure, sum(n * (n - 1) / 2) AS pairs_a
        FROM (SELECT set_a, set_b, in_a, sum(n) AS n, max(n) AS largest FROM shared GROUP BY ALL)
        GROUP BY ALL
    ), of_b AS (
        SELECT set_a, set_b, sum(n * (n - 1) / 2) AS pairs_b
        FROM (SELECT set_a, set_b, in_b, sum(n) AS n FROM shared GROUP BY ALL) GROUP BY ALL
    ), terms AS (
        SELECT *, pairs_a * pairs_b / nullif(total * (total - 1) / 2, 0) AS expected
        FROM of_both JOIN of_a USING (set_a, set_b) JOIN of_b USING (set_a, set_b)
    )
    SELECT set_a, set_b, cells, pure / total AS purity,
        coalesce((pairs - expected) / nullif((pairs_a + pairs_b) / 2 - expected, 0), 1)
            AS adjusted_rand
    FROM terms
"""

CLUSTER_SEPARATION = f"""
    WITH members AS ({MEMBERS}), middles AS (
        SELECT cluster_id, count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM members GROUP BY cluster_id
    ), clusters AS (
        SELECT c.*, if(avg({metres("p", "c")}) < 0.01, 0, avg({metres("p", "c")})) AS scatter_m
        FROM members p JOIN middles c ON p.cluster_id = c.cluster_id GROUP BY ALL
    ), rivals AS (
        SELECT a.cluster_id, a.n, a.scatter_m, b.cluster_id AS rival_id,
            (a.scatter_m + b.scatter_m) / ({metres("a", "b")}) AS overlap
        FROM clusters a LEFT JOIN clusters b ON {metres("a", "b")} > 0
        QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY overlap DESC, rival_id) = 1
    )
    SELECT *, avg(overlap) OVER () AS davies_bouldin FROM rivals
"""
