"""DuckDB reference SQL for the jobs in `ingest`."""

from geoseason.plans.inputs_sql import (
    DATED_LINES,
    PARSED_LINES,
    GEOTAGGED_LINES,
    VALID_COORDINATES,
)

_BODY_LINES = f"({PARSED_LINES}) WHERE line_no <> 1 AND line <> ''"

SKIP_HEADER = "SELECT file_id, line_no, line FROM photo_lines WHERE line_no <> 1"

DROP_EMPTY_LINES = f"{SKIP_HEADER} AND length(line) > 0"

SPLIT_FIELDS = f"""
    SELECT file_id, line_no, n_fields, photo_id, latitude_text, longitude_text, time_text
    FROM {_BODY_LINES}
"""

COERCE_COORDINATES = f"""
    SELECT file_id, line_no, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
    FROM {_BODY_LINES}
"""

PARSE_TIMESTAMPS = f"SELECT file_id, line_no, time_text, taken_at FROM {_BODY_LINES}"

FILTER_VALID_2D = f"SELECT file_id, line_no, line FROM ({GEOTAGGED_LINES})"

FILTER_VALID_3D = f"SELECT file_id, line_no, line FROM ({DATED_LINES})"

FILE_QUALITY_REPORT = f"""
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (line = '') AS n_empty,
        count(*) FILTER (placed AND line_no <> 1) AS kept_2d,
        count(taken_at) FILTER (placed AND line_no <> 1) AS kept_3d,
        count(DISTINCT photo_id) FILTER (placed AND line_no <> 1) AS distinct_ids,
        bool_or(placed AND line_no = 1) AS lost_first_line
    FROM ({PARSED_LINES}) GROUP BY file_id
"""

ROLLED_TIMESTAMPS = f"""
    SELECT file_id, line_no, time_text, taken_at,
        CASE WHEN t[2] NOT BETWEEN 1 AND 12 THEN 'month'
             WHEN t[3] NOT BETWEEN 1 AND day(last_day(make_date(t[1], t[2], 1))) THEN 'day'
             WHEN t[4] > 23 THEN 'hour'
             WHEN t[5] > 59 THEN 'minute'
             ELSE 'second' END AS bad_field
    FROM ({DATED_LINES})
    WHERE t <> [year(taken_at), month(taken_at), day(taken_at),
                hour(taken_at), minute(taken_at), second(taken_at)]
"""

REPEATED_PHOTO_IDS = f"""
    SELECT photo_id, count(*) AS n, count(DISTINCT (latitude, longitude, taken_at)) AS versions,
        count(DISTINCT (latitude, longitude)) FILTER ({VALID_COORDINATES}) AS places,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM photos GROUP BY photo_id HAVING count(*) > 1
"""
