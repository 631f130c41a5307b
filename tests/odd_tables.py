"""A small edge-case dataset. All rows, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geoseason.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN, INFINITY = float("nan"), float("inf")
RECEIVED_AT = datetime(2024, 1, 8)
DEFAULT_PIN = (57.25, 0.125)
# Locations on the prime meridian, the equator, both sides of the antimeridian and in the Arctic.
TOWNS = [(51.48, 0.0), (0.0, 37.0), (-16.8, 179.99), (-16.8, -179.99), (78.2, 15.6)]

EDGE_CASE_PHOTOS = [
    ("null place", None, 5.0, datetime(2019, 5, 1)),
    ("not a number", NAN, NAN, datetime(2019, 5, 1)),
    ("not a number", NAN, NAN, datetime(2019, 5, 1)),
    ("zero", 0.0, 5.0, None),
    ("zero", -0.0, 5.0, None),
    ("off the map", 90.5, INFINITY, datetime(2019, 5, 1)),
    ("pole", 90.0, 180.0, datetime(2016, 12, 31, 23, 59, 59)),
    ("beside the pole", 89.9995, -40.0, datetime(2016, 2, 29, 12)),
    ("south-west", -90.0, -180.0, datetime(1958, 7, 19, 12)),
    ("clocks go forward", 40.7, -74.0, datetime(2021, 3, 14, 2, 30)),
    ("clocks go back", 40.7, -74.0, datetime(2021, 11, 7, 1, 30, 0, 123_900)),
    ("", 10.0, 10.0, None),
    ("", 10.0, 10.0, datetime(2020, 1, 1)),
    (" padded ", 10.0, 11.0, datetime(2037, 6, 11)),
    ("\u00e9", 10.0, 11.0, None),
    ("e\u0301", 10.0, 11.0, None),
]

EDGE_CASE_LINES = [
    "",
    " ",
    ",,,",
    ", , , ",
    "\ufeffID, LAT, LON, TAKEN",
    "only an id",
    "a,1,2",
    "b,1,2,,,,",
    "c,1,2, ",
    "d,1,2,2019:01:01 00:00:00, ",
    "e,1,2,2019:01:01 00:00:00,,",
    "f,5.,.5,2019:02:30 25:00:00",
    "g,+1e1,-2.5E-1,2019:13:01 24:00:00",
    "h,\t3\x00,\x1f4 ,\t 2019:0:0  1:2:3 pm",
    "i,NaN,1,2019:01:01 00:00:00",
    "j,1d,0x1p3,2019:01:01 00:00:00",
    "k,\xa01,2,2019:01:01 00:00:00",
    "l,1,2\u2028,2019:01:01 00:00:00",
    "m,-0.0,2,2019:01:01 00:00:00",
    "n,1e-999,2,2019:01:01 00:00:00",
    "o,1e999,2,2019:01:01 00:00:00",
    "p,999,2,2019:01:01 00:00:00",
    "q,90,-180,2021:03:14 02:30:00",
    "r,1,2,0000:13:01 00:00:00",
    "s,1,2,9999:12:31 23:59:60",
    "t,1,2,0001:00:01 00:00:00",
    "u,1,2,2019:01:01 00:00:001",
    "v,1,2,2019:12:31 23:60:61+02:00",
    "w,1,2,\uff12019:01:01 00:00:00",
    "x,1,2,1582:10:10 12:00:00",
    '"y","1","2","2019:01:01 00:00:00"',
    ",10,10",
    " padded ,10,11,2037:06:11 00:00:00",
    "z,1,2,2019:01:01 00:00:00 " + "caption " * 12_000,
    "long," + "1" * 50_000 + "x," + "," * 50_000 + "x",
]


def rows() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)

    def jitter(location: tuple[float, float], max_offset: float) -> tuple[float, float]:
        return tuple(
            round(coord + rng.uniform(-max_offset, max_offset), 6) for coord in location
        )

    def generate_photos(n_sessions: int) -> list[tuple]:
        photos = []
        for i in range(n_sessions):
            timestamp = datetime(2018, 12, 20) + timedelta(hours=rng.randrange(20_000))
            session_centre = jitter(TOWNS[i % len(TOWNS)], 0.006)
            for _ in range(rng.randrange(1, 30)):
                timestamp += timedelta(
                    seconds=rng.choice([0, 60, 600, 1800, 1801, 3600])
                )
                location = DEFAULT_PIN if i % 3 == 0 else jitter(session_centre, 0.002)
                taken_at = None if rng.random() < 0.1 else timestamp
                photos.append((str(rng.randrange(900)), *location, taken_at))
        return photos

    def format_line(
        photo_id: str, latitude: float, longitude: float, time: datetime | None
    ) -> str:
        return f"{photo_id}, {latitude}, {longitude}, {time and time.strftime('%Y:%m:%d %H:%M:%S')}"

    def random_centre() -> tuple[float, float]:
        return jitter(rng.choice([*TOWNS, DEFAULT_PIN]), 0.009)

    def random_scaled_centre() -> list[float]:
        return [rng.uniform(0, 100) for _ in range(3)]

    def assign_label(latitude: float | None) -> int | None:
        """Return a latitude-based label, or occasionally null or an ID with no matching centre."""
        base_label = 10 if latitude and latitude > 30 else 11
        return rng.choice([None, 99] + [base_label] * 18)

    photos = generate_photos(30) + EDGE_CASE_PHOTOS
    files = [
        ["id,lat,lon,time", *EDGE_CASE_LINES],
        [format_line(*photo) for photo in generate_photos(12)],
        ["", *(format_line(*photo) for photo in generate_photos(12))],
        ["nothing but a header"],
    ]
    start_set_sizes = {3: 2, 5: 16, 8: 16, 9: 16, 11: 5}
    return {
        "photos": [
            (*photo, RECEIVED_AT - timedelta(rng.randrange(2))) for photo in photos * 2
        ],
        "labelled_points": [
            (point_id, assign_label(photo[1]), *photo[1:])
            for point_id, photo in enumerate(photos)
        ],
        "photo_lines": [
            (file_id, line_no, RECEIVED_AT + timedelta(hours=15 * file_id), text)
            for file_id, lines in enumerate(files)
            for line_no, text in enumerate(lines, start=1)
        ],
        "centres_2d": [
            (12, 57.0, 1.0),
            (10, 57.0, 1.0),
            (-3, 1.0, 36.0),
            (11, -17.0, 179.0),
            (2**40, 50.0, -1.0),
            (20, -60.0, 90.0),
        ],
        "centres_3d": [(9 - i, *random_scaled_centre()) for i in range(9)]
        + [(30, 80.0, 50.0, 100.0), (31, 0.0, 100.0, 0.0)],
        "start_sets": [
            (set_id, cluster_id, *random_centre(), rng.uniform(0, 100))
            for set_id, size in start_set_sizes.items()
            for cluster_id in range(size)
        ],
        "fine_centres": [(1000 - i, *random_centre()) for i in range(300)]
        + [
            (5, *DEFAULT_PIN),
            (4, *DEFAULT_PIN),
            (3, 89.999, 100.0),
            (2, -45.0, -100.0),
        ],
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file in `folder` and return the folder path."""
    for name, records in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet"
        )
    return str(folder)
