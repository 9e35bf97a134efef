"""Generate a small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from short lists so that nulls, ties, duplicate rows and duplicate keys are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from farelake.feeds import FHV, GREEN, SERVICES, YELLOW, Service
from tests.building import write_data_folder

ZONES = [
    (1, "North", "Central Park", "Core"),
    (2, "North", "CENTRAL PARK", "Core"),
    (3, "North", "Central Park ", None),
    (4, "Unknown", "Unknown", "Outer"),
    (5, None, None, None),
    (6, "South", 'Écluse "A" / B', "Outer"),
    (7, "South", 'Écluse "A" / B', "Airfield"),
    (8, "South", "Never visited", "Outer"),
]

# Covers report date boundaries, both daylight saving transitions, and timestamps that are years out of range.
PICKUP_TIMES = [
    "1969-12-31 23:59:59",
    "2019-01-01 00:00:00",
    "2019-03-10 02:30:00",
    "2019-03-31 23:59:59",
    "2019-11-03 01:30:00",
    "2020-03-31 23:30:00",
    "2021-01-14 00:00:00",
    "2021-01-14 23:59:59",
    "2021-01-15 23:59:59",
    "2041-06-09 12:00:00",
]
OFFSETS = [0, 0, 0, 1, 1800, 3601]
DURATIONS = [-60, 0, 1, 600, 600, 1800, 86_400, 86_401]
# One file has a mid-month date.
FILE_MONTHS = [date(2019, 3, 1), date(2019, 11, 1), date(2020, 4, 15), date(2021, 1, 1)]
AMOUNTS = [
    None,
    0.0,
    0.004,
    0.125,
    1.005,
    -1.005,
    5.0,
    5.0,
    5.0,
    5.0,
    -5.0,
    2.675,
    99_999.99,
]
LOCATIONS = [None, 0, 1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 999]
BASES = [
    None,
    "",
    "  ",
    "B00987",
    "B00987",
    "b00987",
    " B02060 ",
    "B02279",
    "B1234",
    "B00001\t",
    'free, "text" é',
]
COLUMN_VALUES = {
    "pulocationid": LOCATIONS,
    "dolocationid": LOCATIONS,
    "payment_type": [None, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7],
    "store_and_fwd_flag": [None, "", "N", "n", "Y"],
    "dispatching_base_num": BASES,
    "affiliated_base_number": BASES,
}

# Synthetic fields and lines that are deliberately malformed.
EDGE_CASE_FIELDS = [
    "x",
    " 1",
    "1 ",
    "1e3",
    "NaN",
    "--1",
    ".",
    "2.5",
    "-2.5",
    ".50",
    "1.0",
    "007",
    '"1,5"',
    '"NA"',
    "na",
]
EDGE_CASE_FIELDS += [
    "9223372036854775807",
    "9223372036854775808",
    "2019-02-30 00:00:00",
    "2019-03-01",
    "2019-3-1 1:00:00",
]
MALFORMED_LINES = ["", "   ", "\t", "1,2", "~#~#"]
ERROR_PAGE = ["<html>", "<body>Not found</body>"]
ZONE_FILE_LINES = [
    '"Zone","LOCATIONID",note,Borough',
    '"A, ""B""",1,x,N/A',
    "",
    "NA,2.5,,South ",
    "C,one,,",
    "D,4",
    ",,,",
    "E,1,,",
]


def _trips(rng: random.Random, service: Service, count: int) -> list[dict]:
    trips = []
    for _ in range(count):
        row = {
            name: rng.choice(
                COLUMN_VALUES.get(
                    name, AMOUNTS if sql_type == "double" else [None, 1, 2]
                )
            )
            for name, sql_type in service.columns.items()
        }
        pickup = datetime.fromisoformat(rng.choice(PICKUP_TIMES)) + timedelta(
            seconds=rng.choice(OFFSETS)
        )
        row[service.pickup] = pickup if rng.random() > 0.08 else None
        row[service.dropoff] = (
            pickup + timedelta(seconds=rng.choice(DURATIONS))
            if rng.random() > 0.08
            else None
        )
        trips.append(row | {"file_month": rng.choice(FILE_MONTHS)})
    duplicates = [
        row | {"file_month": rng.choice(FILE_MONTHS)}
        for row in trips[:10] + trips[:1] * (count // 3)
    ]
    refunds = [
        row | {"total_amount": -row["total_amount"]}
        for row in trips[:20]
        if row.get("total_amount")
    ]
    return trips + duplicates + refunds


def _generate_reissued_trips(
    rng: random.Random, yellow_trips: list[dict]
) -> list[dict]:
    reissues = [
        (FILE_MONTHS[0], "2020-01-01"),
        (FILE_MONTHS[0], "2020-06-01"),
        (FILE_MONTHS[1], "2020-06-01"),
    ]
    rows = []
    for month, issued_at in [*reissues, (date(2018, 12, 1), "2020-07-01")]:
        sampled_rows = [
            row
            for row in yellow_trips
            if row["file_month"] == month and rng.random() < 0.6
        ]
        updated_rows = [
            row | {"tip_amount": 0.5} if rng.random() < 0.3 else row
            for row in sampled_rows
        ]
        rows += [
            row | {"file_month": month, "issued_at": issued_at}
            for row in updated_rows + _trips(rng, YELLOW, 3)
        ]
    return rows


def _generate_zone_snapshots(rng: random.Random) -> list[tuple]:
    snapshot_dates = [
        "2019-01-02",
        "2019-03-10",
        "2019-04-01",
        "2020-01-01",
        "2020-04-01",
        "2021-01-15",
    ]
    return [
        (
            snapshot_date,
            locationid,
            borough,
            rng.choice([zone, zone, zone, None, "Renamed"]),
            service_zone,
        )
        for snapshot_date in snapshot_dates
        for locationid, borough, zone, service_zone in ZONES
        if rng.random() < 0.8
    ]


def _generate_csv_lines(
    rng: random.Random, service: Service, header: list[str], quote: str = ""
) -> list[str]:
    def format_field(value: object) -> str:
        if value is None:
            return rng.choice(["", "NA", "N/A"])
        if quote or {",", '"'} & set(str(value)):
            return '"' + str(value).replace('"', '""') + '"'
        return str(value)

    lines = [",".join(f"{quote}{name}{quote}" for name in header)]
    for row in _trips(rng, service, 12):
        fields = [
            format_field(row.get(name.lower(), row[service.pickup])) for name in header
        ]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        lines.append(",".join(fields))
    return lines


def generate_edge_case_csv_files() -> dict[str, list[str]]:
    """Return the lines of each simulated source file, keyed by path."""
    rng, files = random.Random(7), {}
    for service in SERVICES:
        columns, stem = list(service.columns), f"{service.name}_tripdata"
        base_lines = _generate_csv_lines(rng, service, columns)
        files |= {
            f"a/{stem}_2019-03.csv": base_lines + MALFORMED_LINES + base_lines[:2],
            f"b c/{stem}_2019-03.csv": _generate_csv_lines(
                rng, service, [name.upper() for name in reversed(columns)], '"'
            ),
            f"a/{stem}_2019-04.csv": base_lines[:1],
            f"a/{stem}_2019-04.csv.tmp": base_lines[:3],
            f"a/{stem}_2019-13.csv": base_lines[:3],
            f"a/{stem}_2018-12.csv": base_lines[:3],
            f"a/{stem.upper()}_2019-05.CSV": base_lines[:3],
            f"a/{stem}_2020-02.csv": ERROR_PAGE,
            f"é/{stem}_2021-01.csv": _generate_csv_lines(
                rng, service, [*columns[:-1], "note"]
            ),
            f"Z/{stem}_2021-01.csv": _generate_csv_lines(
                rng, service, [columns[0], "on", "off", *columns[3:]]
            ),
            f"a/{stem}_2021-01.csv": ERROR_PAGE,
            f"a/{stem}_2021-03.csv": base_lines[:1],
            f"a/{stem}_2021-09.csv": base_lines[:6],
        }
    return files


def write_edge_case_data(data_dir: Path) -> str:
    rng = random.Random(11)
    yellow_trips = _trips(rng, YELLOW, 400)
    # Line numbers need not start at 0 or be contiguous, and row order is not guaranteed.
    lines = [
        (path, 3 + 2 * n, text)
        for path, texts in generate_edge_case_csv_files().items()
        for n, text in enumerate(texts)
    ]
    rng.shuffle(lines)
    return write_data_folder(
        data_dir,
        trip_file_lines=lines,
        zone_file_lines=list(enumerate(ZONE_FILE_LINES)),
        yellow_trips=yellow_trips,
        green_trips=_trips(rng, GREEN, 150),
        fhv_trips=_trips(rng, FHV, 300),
        yellow_reissues=_generate_reissued_trips(rng, yellow_trips),
        taxi_zones=ZONES,
        zone_snapshots=_generate_zone_snapshots(rng),
    )
