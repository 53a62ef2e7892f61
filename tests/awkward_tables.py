"""Small edge-case input tables with missing values, ties, duplicates and malformed strings.

All rows are synthetic, including the names and the deliberately corrupted CSV lines.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

NAN = float("nan")
MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def time(offset: int, hour: int = 18) -> datetime:
    return datetime.combine(day(offset), datetime.min.time()) + timedelta(hours=hour)


VISITS = [
    *[("air_a", day(7 * week), count) for week, count in enumerate([1, 2, 3, 4])],
    # A mean of 1/16 is an exact tie when rounding to three decimal places.
    *[("air_a", day(1), 0)] * 15,
    ("air_a", day(8), 1),
    ("air_a", day(2), None),
    ("air_a", day(3), -3),
    ("air_a", day(3), 2),
    ("air_a", day(63), 9),
    ("air_a", day(63), 9),
    ("air_a", day(65), 4),
    ("air_a", day(66), None),
    ("air_b", day(31), 7),
    ("air_b", day(32), 5_000_000_000),
    ("air_b", day(38), 6),
    ("air_b", day(70), -1),
    ("air_unrequested", day(0), 11),
    ("air_unrequested", day(70), 11),
    ("air_newcomer", day(69), 3),
]

AIR_RESERVE = [
    ("air_a", time(63, 1), time(62, 23), 3),
    *[("air_a", time(63), time(20), 4)] * 2,
    ("air_a", time(63), time(31, 23), 1),
    ("air_a", time(65), time(10), None),
    ("air_a", time(71), None, -2),
    ("air_a", None, time(1), 2),
    ("air_b", time(38), time(40), 0),
    ("air_b", time(31, 9), time(31, 20), 5),
    ("air_nowhere", time(5), None, None),
]

HPG_RESERVE = [
    *[("hpg_1", time(63), time(63 - lead_days), 2) for lead_days in (1, 2, 3, 40)],
    ("hpg_1", time(64), None, 6),
    ("hpg_shared", time(70), time(72), None),
    ("hpg_shared", time(38), time(0), -4),
    ("hpg_unmapped", time(7), time(0), 8),
    ("hpg_undated", None, None, None),
    ("air_a", time(63), time(60), 100),
]

PASSENGERS = [
    (9, 1, 1, "Roe, Mlle. Ann B.", "female", 30.0, 0, 0, "T1", 80.0, "B2", "S"),
    (2, 0, 3, 'Doe, Mr. Al "Ace"', "male", NAN, 1, 0, "T1", 7.5, None, "C"),
    (4, 1, 1, "Poe, the Countess. of X", "Female", 22.0, 0, 2, None, 80.0, "", None),
    (5, 0, 3, "no title", None, None, 0, 0, "", NAN, "A1", "S"),
    (7, 1, 3, "Loe,  Dr. Sam", None, 22.0, 4, 1, "é", 0.0, None, "C"),
    (11, 0, 2, "Moe, Jr, Capt. Bo ", "male ", 30.0, 0, 0, "é", None, None, ""),
    (12, 0, 3, "Noe, . Cy", "male", 0.5, 0, 0, "～", 7.5, None, "Q"),
    (20, 1, 3, "Zoe, Ms. Di", "male", 71.0, 0, 0, "\U0001f600", 9.0, None, None),
    (21, 1, 2, "Yoe, Ms. Eve", "female", None, 0, 0, "T2", 10.0, None, None),
    (-3, 1, 2, "", "female", None, 0, 0, "T2", 11.0, None, None),
    (30, 0, 3, "Woe, Mme without a period", "male", None, 0, 0, "T3", 12.0, None, None),
    (31, 0, 3, "Voe, Jonk\nheer. Fe", "male", None, 0, 0, "T4", 13.0, None, None),
]

NEW_PASSENGERS = [
    (1, 3, "Abe, Rev. Gus", "male", 90.0, 0, 0, "N1", 500.0, "Z9", "X"),
    (9, 1, "Bea, Dona. Hil", "FEMALE", NAN, 1, 1, "T1", None, None, None),
    (-8, 2, "Cid", None, 0.1, 0, 0, "N2", NAN, "", "S"),
]

DELIVERED_FILES = [
    (
        ("air_visit_data", "visits_late.csv", time(73)),
        "air_store_id,visit_date,visitors",
        "air_a,2024-01-01,",
        '"air_b","2024-02-01","7"',
        "air_z,2024-02-29,-1",
        "air_z,2024-02-29,2",
    ),
    (
        ("air_visit_data", "visits_early.csv", time(71)),
        "air_store_id,visit_date,visitors",
        "air_a,2024-01-01,50",
        "air_a,2024-01-08,9223372036854775807",
        "air_a,2024-01-15,9223372036854775808",
        "air_a,2023-02-29,1",
        "air_a,2024-1-22,1",
        "air_a,2024-01-22, 1",
        "air_a,,one",
        '"",2024-01-22,1',
        "air_a,2024-01-22,1,",
        "",
        "air_store_id,visit_date,visitors",
    ),
    (
        ("air_reserve", "air.csv", time(71)),
        "air_store_id,visit_datetime,reserve_datetime,reserve_visitors",
        *["air_a,2024-03-04 01:00:00,2024-03-03 23:00:00,2"] * 2,
        "air_y,2024-03-05 12:00:00,,",
        "air_a,,2024-03-03 23:00:00,2",
        "air_a,2024-03-04 24:00:00,2024-03-03 23:00:00,2",
        "air_a,2024-03-04 10:00:00,2024-03-03 23:59:60,2.5",
        "air_a,2024-03-04T10:00:00,2024-03-03,2",
    ),
    (
        ("hpg_reserve", "hpg.csv", time(75)),
        'hpg_store_id,"visit, when",,reserve_visitors',
        "hpg_shared,2024-02-08 18:00:00,2024-02-09 18:00:00,-3",
        "hpg_unmapped,2024-02-08 18:00:00,2024-02-01 18:00:00,3",
        ",2024-02-08 18:00:00,2024-02-01 18:00:00,3",
    ),
    (
        ("passengers", "people.csv", time(72)),
        "passenger_id,survived,pclass,full_name,sex,age,sibsp,parch,ticket,fare,cabin,embarked",
        '1,0,3,"Doe, Mr. Al ""Ace""", male,"",0,0,"""",-7.25,,',
        "2,,,,,,,,,,,",
        '3,0,3,"Doe, Mr. Cut',
        '4,0,3,Doe,male,"31,5",0,0,T,1e3,,S',
        "5,2147483648,3,Doe,male,1.,0,0,T,1,,S",
        '6,0,3,"Doe"x,male,1,0,0,T,1,,S',
    ),
    (("passengers", "header_only.csv", time(72)), "a,b"),
    (("menus", "empty_header.csv", time(72)), "", "1"),
    (("menus", "open_header.csv", time(72)), '"a,b', "1,2"),
]

_LINES = [
    (*file_metadata, line_no, line)
    for file_metadata, *lines in DELIVERED_FILES
    for line_no, line in enumerate(lines, start=1)
]

EDGE_CASE_TABLES = {
    "air_visit_data": VISITS,
    "air_reserve": AIR_RESERVE,
    "hpg_reserve": HPG_RESERVE,
    "air_store_info": [
        ("air_a", "\U0001f600 bar", ' North, "old" town ', 35.1, NAN),
        ("air_b", "～ bar", None, None, 139.7),
        ("air_idle", "", "north\nside", -1.5, 0.0),
        ("air_unrequested", "A first", "A first", 1.0, 2.0),
    ],
    "hpg_store_info": [
        ("hpg_1", "Grill", "x", 1.0, 2.0),
        ("hpg_shared", "grill", "x", NAN, None),
        ("hpg_unmapped", None, None, 1.0, 2.0),
    ],
    "store_id_relation": [
        ("air_a", "hpg_1"),
        ("air_b", "hpg_shared"),
        ("air_unrequested", "hpg_shared"),
        ("air_gone", "hpg_gone"),
    ],
    "sample_submission": [
        (request_id, None if "x" in request_id else 0)
        for request_id in [
            *[f"air_a_{day(71 + offset)}" for offset in range(7)],
            "air_a_2024-03-12_x",
            "AIR_A_2024-03-12",
            "air_b_2024-03-15",
            "air_b_2024-03-18",
            "air_idle_2024-03-12",
            'air_"q", r_2024-03-12',
            "__2024-03-12",
            "air_a_2024-03-12 ",
            "air_a_2024-03-12\n",
            "air_a_2024-02-30",
            "air_a_0000-01-01",
            "air_x_2024-3-12",
            "air_2024-03-12",
            "",
        ]
    ],
    "date_info": [
        (day(offset), f"{day(offset):%A}", int(offset == 0))
        for offset in range(72)
        if offset != 3
    ],
    "passengers": PASSENGERS,
    "new_passengers": NEW_PASSENGERS,
    "csv_lines": [(line_id, *line) for line_id, line in enumerate(_LINES, start=1)],
}
