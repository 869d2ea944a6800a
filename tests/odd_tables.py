"""Hand-written input tables in which nearly every row covers an edge case.

All names and deliberately corrupted lines are synthetic test data.
"""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from pedalcast import schemas
from tests.support import Dataset, create_arrow_table, make_line_rows

NAN = float("nan")
SPECIAL_CHARS_NAME = ' Quay, "north"\\side\r\nsecond line é '
DAYS = [date(2023, 12, 30) + timedelta(offset) for offset in range(745)]


def count(
    site_id, direction, start, amount, file_month=None, kind="FIETSERS", minutes=60
) -> tuple:
    """Build a `traffic_counts` row. The source file's month defaults to the month of `start`."""
    start_time = datetime.fromisoformat(start) if start else None
    end_time = (
        start_time + timedelta(minutes=minutes)
        if start_time and minutes is not None
        else None
    )
    return (
        site_id,
        direction,
        kind,
        start_time,
        end_time,
        amount,
        f"data-{file_month or start[:7]}.csv",
    )


def _make_count_rows() -> list[tuple]:
    baseline_rows = [
        count(
            site_id,
            direction,
            f"{day} 08:00",
            0 if site_id == 8 else (7 * day.toordinal() + 13 * site_id) % 90,
        )
        for site_id in (1, 2, 8)
        for direction in ("IN", "OUT")
        for day in DAYS
        if day.day != 13
        and not (site_id == 2 and day.year == 2024 and day.weekday() == 4)
    ]
    return baseline_rows + [
        count(1, "IN", "2024-03-31 02:30", 5, minutes=15),
        count(1, "IN", "2024-10-27 02:30", 6, minutes=15),
        count(1, "IN", "2024-10-27 02:30", 6, minutes=15),
        count(1, "IN", "2024-05-01 23:45", 3, minutes=15),
        count(1, "IN", "2023-11-02 10:00:00.123456", 9, file_month="2024-02"),
        count(1, "IN", "2024-06-01 10:00", -999),
        count(1, "IN", "2024-06-02 10:00", 4, file_month="2024-01", minutes=61),
        count(1, "IN", "2024-06-03 10:00", 4, file_month="2024-13"),
        count(1, "IN", "2024-06-04 10:00", 4, minutes=0),
        count(1, "IN", "2024-06-05 10:00", 4, minutes=None),
        count(1, "in", "2024-06-01 10:00", 2),
        count(1, "", "2024-06-01 10:00", 2),
        count(1, None, "2024-06-13 10:00", 2),
        count(1, "IN", None, 2, file_month="2024-06"),
        count(None, "IN", "2024-06-01 10:00", 2),
        count(1, "IN", "2024-06-01 11:00", 50, kind="fietsers"),
        count(1, "IN", "2024-06-01 11:00", 50, kind=None),
        count(3, "IN", "2024-06-01 10:00", None),
        count(3, "IN", "2024-06-04 10:00", 0),
        count(3, "IN", "2024-06-05 10:00", 8),
        count(3, "IN", "2024-06-06 10:00", -1),
        count(4, "IN/OUT", "2025-02-01 10:00", 11),
        count(5, "IN", "2025-02-01 10:00", 12),
        count(6, "IN", "2025-02-02 10:00", 13),
        count(99, "IN", "2025-02-02 10:00", 14),
        (None, None, None, None, None, None, "data-2024-06.csv"),
        (
            1,
            "IN",
            "FIETSERS",
            datetime(2024, 6, 7),
            datetime(2024, 6, 8),
            70,
            "notes.txt",
        ),
    ]


SITES = [
    (
        1,
        101,
        4.0,
        51.0,
        SPECIAL_CHARS_NAME,
        "Roads",
        "N1",
        "North",
        "Ashby",
        60,
        date(2019, 8, 1),
    ),
    (2, 102, 4.5, 51.2, "Ferry", "", None, "", "Ashby", 15, None),
    (3, None, NAN, 51.0, "Ferry", None, None, "North ", None, None, None),
    (4, 104, 0.0, 0.0, "", None, None, "All", "All", None, None),
    (5, 105, 4.0, 90.0, None, None, None, "North", "Élan", None, None),
    (6, 106, 51.0, 4.0, "Élan", None, None, None, "Élan", None, None),
    (7, 107, 4.1, 51.1, "Never counted", None, None, "West", "Cove", None, None),
    (8, 108, 4.0, 51.0, "Stuck", None, None, "Zero", "Ashby", None, None),
]
DIRECTIONS = [
    (1, "IN", "Centre"),
    (1, "IN", "Centre"),
    (1, "OUT", " centre"),
    (1, "", "Blank"),
    (2, "IN", "Centre"),
    (2, "IN", None),
    (4, "IN/OUT", ""),
    (None, "IN", "Nowhere"),
    (1, None, "Nowhere"),
]
PIXELS = [
    (21, 4.02, 51.0),
    (20, 4.02, 51.0),
    (22, 4.5, 51.25),
    (23, None, 51.0),
    (24, 4.0, NAN),
    (25, 181.0, 0.0),
]


def _make_grid_weather_rows() -> list[tuple]:
    rng = np.random.default_rng(7)
    rows = []
    for pixel_id in (20, 22):
        for day in DAYS:
            values = rng.uniform(0, 20, 9).round(2).tolist()
            values[3] = [0.0, 0.0, 1.0, 5.0, 12.5][day.toordinal() % 5]
            values[5] = 1013.3
            if day.day == 21:
                values[0] = NAN if pixel_id == 20 else None
            if day != date(2025, 2, 11):
                rows.append((pixel_id, day, *values))
    return rows + [
        rows[40],
        (20, date(2024, 7, 1), *[1.0] * 5),
        (None, date(2024, 6, 1), 5.0),
        (20, None, 5.0),
    ]


SITE_WEATHER = [
    (datetime(2024, 3, 31, 2), 4.0, NAN, None, "weather_site_1.csv"),
    (datetime(2024, 3, 31, 2, 59), 6.0, 1.0, None, "weather_site_0001.csv"),
    (datetime(2024, 6, 1, 8), 15.0, 0.0, 2.5, "weather_site_old_1.csv"),
    (datetime(2024, 6, 1, 8), 99.0, 9.0, 9.0, "weather_site_1_copy.csv"),
    (datetime(2024, 6, 1, 8), 99.0, 9.0, 9.0, "Weather_site_1.csv"),
    (datetime(2024, 6, 1, 8), 99.0, 9.0, 9.0, "weather_site_99999999999999999999.csv"),
    (datetime(2024, 6, 1, 3), 1e-7, 0.0, 1.0, "weather_site_7.csv"),
    (None, None, None, None, "weather_site_7.csv"),
]
COUNT_FILES = {
    "data-2024-06.csv": [
        "1,IN,FIETSERS,2024-06-01 08:00:00,2024-06-01 09:00:00,3.0",
        "1,IN,FIETSERS,2024-06-01 08:00:00.0,2024-06-01 09:00:00.0,NaN",
        "30.0, IN ,FIETSERS,2024-06-02 08:00:00,2024-06-02 09:00:00,7",
        '30,"OUT",FIETSERS,2024-03-31 02:30:00,2024-03-31 02:45:00,',
        "",
        "site,direction,type,from,to,amount",
        "#1,IN,FIETSERS,2024-06-01 08:00:00,2024-06-01 09:00:00,3",
        "1,,FIETSERS,2024-06-01 08:00:00,2024-06-01 09:00:00,3",
        "1,IN,FIETSERS,2024-02-30 08:00:00,2024-06-01 09:00:00,3",
        "1,IN,FIETSERS,2024-06-01 24:00:00,2024-06-02 09:00:00,3",
        "1,IN,FIETSERS,2024-06-01 08:00:00,2024-06-01 08:00:00,3",
        "1,IN,FIETSERS,2024-06-01 08:00:00,2024-06-01 09:00:00,2.5",
        "1,IN,FIETSERS,2024-06-01 08:00:00,2024-06-01 09:00:00,-1",
        "1,IN",
        " ",
    ],
    "data-2024-07.csv": [
        "30,IN,FIETSERS,2024-07-01 08:00:00,2024-07-01 09:00:00,5",
        "1,IN,FIETSERS,2024-07-01 08:00:00,2024-07-01 09:00:00,31,OUT,FIETSERS",
    ],
    "data-2024-08.csv": [""],
    "data-2026-03.csv": ["1,IN,FIETSERS,2024-10-27 02:30:00,2024-10-27 02:45:00,1"],
}
REGISTER_FILES = {
    "sites.csv": [
        '30,130,4.01,51.01,"Mill, ""old"" \\ side", Roads ,N2,North,Ashby,15.0,2024-01-31',
        "30,130,4.49,51.2,Mill,Roads,N2,North,Ashby,many,2024-02-30",
        "1,101,NaN,north,Short",
        "7,107,4.1,51.1,Never counted,,,West,Cove,,",
        "3,,,51.0,Ferry,,,North ,,,",
        "2,102,4.5,51.2,Ferry,,,,Ashby,15,,",
        ",131,4.0,51.0,No id",
        "",
    ],
    "richtingen.csv": [
        '30, IN ,"To, fro"',
        "30, IN ,Twice",
        "x,IN,Bad id",
        '1,IN,""',
        "1",
        "1,OUT,Too,many",
        "",
    ],
    "pixel_metadata_0.csv": [
        "PIXEL_LAT_CENTER;ALT;Pixel_Id;PIXEL_LON_CENTER",
        "51;9;40;4;extra",
        "51.2;9;41;4.5",
        "",
    ],
    "pixel_metadata_1.csv": [
        "pixel_id;pixel_lon_center;pixel_lat_center",
        ";4.01;51.01",
        "42;NaN",
        "43;east;1e1",
    ],
    "pixel_metadata_2.csv": ["pixel_id;pixel_lon_center", "44;4.0"],
}
WEATHER_FILES = {
    "grid_0_2024-06.csv": [
        "DAY;pixel_id;temp_min;TEMP_MAX;wind_speed;other",
        "2024-06-02;40;8;19.5;3;x;surplus",
        "2024-06-02;41;err;NaN",
        "2024-06-02;20;1;2",
        "2024-06-31;40;8;19.5",
        "2026-01-01;40;8;19.5",
        "2024-06-03;;8;19.5",
        "",
    ],
    "grid_1_2024-06.csv": [
        "pixel_id;day;pressure",
        "20;2024-06-02;1000",
        "20;2025-02-11;990",
        "40;2024-06-02;",
    ],
    "units.csv": ["measure;unit", "pressure;hPa"],
}
SELECTIONS = [
    (1, "All", "All", "All", "All", None, None, "temp_max"),
    (2, None, None, None, None, date(2024, 6, 1), None, None),
    (
        3,
        "North",
        "Ashby",
        SPECIAL_CHARS_NAME,
        "Weekend",
        date(2024, 1, 1),
        date(2024, 12, 31),
        "precip_quantity",
    ),
    (
        4,
        "North",
        "Ashby",
        SPECIAL_CHARS_NAME,
        "Weekend",
        date(2024, 1, 1),
        date(2024, 12, 31),
        "pressure",
    ),
    (5, "", "All", None, "Weekday", None, None, "TEMP_MIN"),
    (6, "All", "Élan", "All", "All", None, None, "temp_min"),
    (7, "All", "All", "Ferry", "All", date(2025, 1, 1), date(2024, 1, 1), "temp_min"),
    (8, "north", "All", "All", "All", None, None, "temp_min"),
    (9, "All", "All", "All", "Holiday", None, None, "temp_min"),
    (10, "All", "All", "All", "All", date(2025, 2, 11), date(2025, 2, 11), "temp_min"),
    (11, "All", "All", "", "All", None, None, "temp_min"),
]


def write_edge_case_tables(folder: Path) -> Dataset:
    tables = {
        "traffic_counts": (_make_count_rows(), schemas.COUNTS_WITH_FILE_NAME),
        "count_sites": (SITES, schemas.SITES),
        "site_directions": (DIRECTIONS, schemas.DIRECTIONS),
        "grid_pixels": (PIXELS, schemas.PIXELS),
        "grid_weather": (_make_grid_weather_rows(), schemas.GRID_WEATHER),
        "site_weather": (SITE_WEATHER, schemas.SITE_WEATHER_WITH_FILE_NAME),
        "count_lines": (make_line_rows(COUNT_FILES), schemas.LINES),
        "register_lines": (make_line_rows(REGISTER_FILES), schemas.LINES),
        "weather_lines": (make_line_rows(WEATHER_FILES), schemas.LINES),
        "saved_selections": (SELECTIONS, schemas.SELECTIONS),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            create_arrow_table(reversed(rows), schema), folder / f"{name}.parquet"
        )
    return Dataset(folder)
