"""Generators for small edge-case test tables. All data is synthetic.

The tables cover nulls, NaN and infinities in every column that supports them, exact duplicates,
frequent ties, day and hour values inconsistent with their timestamp, hours skipped or repeated by
daylight saving, zone names that differ only in spelling, and each kind of degenerate zone.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

from gridload.operators.ingest import HEADER_NAMES
from gridload.schema import DIMENSION_COLUMNS, MEASURE_COLUMNS, READING_COLUMNS
from tests.support import reading

_FIRST_DAYS = (
    "2020-12-30",
    "2021-02-27",
    "2021-03-13",
    "2021-07-21",
    "2021-11-06",
    "2021-12-30",
)
_DAYS = [
    date.fromisoformat(start) + timedelta(days=n)
    for start in _FIRST_DAYS
    for n in range(3)
]
_ZONES = (
    ["NEMA"] * 8
    + ["VT"] * 4
    + ["CT", "CT", 'Süd, "old"', "vt", "NEMA ", "ＶＴ", "", "🔌", None]
)

# Zones in which some measures are constant across all readings.
_DEGENERATE_CASES = {
    "zero load": {"energy": 0.0, "total_lmp": 0.0},
    "negative zero": {"energy": -0.0, "lmp": -0.0},
    "exporter": {"energy": -12.5},
    "constant load": {"energy": 40.1, "energy_normalized": 0.7},
    "also constant": {"energy": 3.3, "energy_normalized": 0.1},
    "stuck sensor": {"t_f": 51.3},
    "no sensor": {"t_f": None},
    "no price": {"lmp": None, "total_lmp": None},
    "no load": {"energy": math.nan, "energy_normalized": None},
}


def _generate_reading(
    rng: random.Random, location: str | None, **overrides: float | None
) -> dict:
    day = rng.choice(_DAYS)
    timestamp = datetime(
        day.year, day.month, day.day, rng.randrange(24), rng.choice([0] * 9 + [30])
    )
    t_f = rng.randrange(-50, 1000) / 10
    energy_normalized = (
        0.3 + abs(t_f - 62) / 150 + rng.gauss(0, 0.04) + (rng.random() < 0.03)
    )
    energy = rng.choice(
        [500.0, 500.0, 750.0, 0.0, -3.0] + [rng.randrange(100_001) / 100] * 7
    )
    measures = {
        "energy": energy,
        "energy_normalized": energy_normalized,
        "t_f": t_f,
        "lmp": rng.choice([100.0, 25.0, rng.randrange(-3000, 20_000) / 100]),
        "total_lmp": rng.randrange(-8000, 400_000) / 4,
    }
    row = reading(location, timestamp, **{**measures, **overrides})
    if rng.random() < 0.04:
        row["day"] += timedelta(days=1)
    if location == "CT":
        row["hour"] += 1
    for name in DIMENSION_COLUMNS[1:]:
        if rng.random() < 0.03:
            row[name] = None
    for name in MEASURE_COLUMNS:
        if rng.random() < 0.1:
            row[name] = rng.choice([None, None, math.nan, math.inf, -math.inf])
    return row


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = [_generate_reading(rng, rng.choice(_ZONES)) for _ in range(1500)]
    for zone, overrides in _DEGENERATE_CASES.items():
        rows += [_generate_reading(rng, zone, **overrides) for _ in range(60)]
    rows += [
        reading(
            "one row", "2021-07-22 05:00", energy=7.0, energy_normalized=0.5, t_f=70.0
        ),
        reading(
            "cancelling", "2021-07-22 05:00", energy=2.0, lmp=150.0, total_lmp=200.0
        ),
        reading(
            "cancelling", "2021-07-22 06:00", energy=-2.0, lmp=20.0, total_lmp=-200.0
        ),
        reading("ancient", "1969-12-31 21:30", energy=1.0, lmp=120.0),
        reading("ancient", "1970-01-01 02:00", energy=6.0, lmp=120.0),
        dict.fromkeys(READING_COLUMNS),
    ]
    duplicate_row = reading(
        "VT", "2021-03-14 02:00", energy=900.0, energy_normalized=0.6, t_f=30.0
    )
    rows += rng.sample(rows, 100) + [duplicate_row] * 300
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(10_000), 700):
        zone = rng.choice([*_ZONES, "only live", "constant load", "stuck sensor"])
        row = _generate_reading(rng, zone, **_DEGENERATE_CASES.get(zone, {}))
        if messages and rng.random() < 0.3:
            original = rng.choice(messages)
            row |= {
                name: original[name] for name in DIMENSION_COLUMNS[: rng.choice([2, 4])]
            }
        midnight = datetime.combine(row["day"] or _DAYS[0], datetime.min.time())
        published_at = midnight + timedelta(hours=rng.choice([24, 24, 47.99, 48, 900]))
        messages.append({"message_id": message_id, "published_at": published_at, **row})
    messages += rng.sample(messages, 80) + messages[:1] * 120
    rng.shuffle(messages)
    return messages


def _generate_requests(rng: random.Random) -> list[dict]:
    offsets = [(day - date(2021, 1, 1)).days for day in _DAYS] + [
        0,
        0,
        364,
        364,
        63,
        64,
        None,
    ]
    zones = [*_ZONES, *_DEGENERATE_CASES, "one row", "cancelling", "unknown"]
    ranges = [(rng.choice(offsets), rng.choice(offsets)) for _ in range(220)]
    ranges += [(0, 364)] * 130 + [(-(2**31), 2**31 - 1), (2**31 - 1, 2**31 - 1)]
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2022, 1, 10) + timedelta(minutes=request_id),
            "lo_offset": lo,
            "hi_offset": hi,
            "left_location": rng.choice(zones),
            "right_location": rng.choice(zones),
        }
        for request_id, (lo, hi) in enumerate(ranges)
    ]


def _format_csv_value(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "NA", "N/A", "#N/A", "NULL", "null"])
    if isinstance(value, datetime):
        us_timestamp = f"{value.month}/{value.day}/{value.year} {value.hour}:{value:%M}"
        return rng.choice([str(value), value.isoformat(), us_timestamp])
    if isinstance(value, int):
        return rng.choice(["{}", "{}.0", " {} "]).format(value)
    if isinstance(value, float) and math.isfinite(value):
        return rng.choice(["{}", "{:E}", "  {}"]).format(value)
    return str(value)


def _generate_export(rng: random.Random, n_lines: int) -> str:
    columns = [
        *zip(HEADER_NAMES, READING_COLUMNS, strict=True),
        ("", "hour"),
        ("note", "location"),
    ]
    rng.shuffle(columns)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header for header, _ in columns)
    for _ in range(n_lines):
        row = _generate_reading(rng, rng.choice(_ZONES))
        fields = [_format_csv_value(rng, row[name]) for _, name in columns]
        # Inject synthetic invalid values and malformed lines.
        if rng.random() < 0.1:
            fields[rng.randrange(len(fields))] = rng.choice(
                ["ERR", "2021-02-30", "1,5", "7.5"]
            )
        if rng.random() < 0.1:
            buffer.write(
                rng.choice(["\n", '"unclosed,1\n', "too,few\n", " \n", 'a"b,'])
            )
        writer.writerow(fields)
    return rng.choice(["", "\ufeff", "\n"]) + rng.choice([str, str.rstrip])(
        buffer.getvalue()
    )


def _files(rng: random.Random) -> list[dict]:
    contents = [_generate_export(rng, n_lines) for n_lines in (1200, 0, *[40] * 10)]
    contents += [
        contents[2],
        contents[3].replace("Location", "location"),
        "",
        "\n\n",
        "a,b\n1,2\n",
    ]
    return [
        {
            "file_name": f"export {index}+ü.csv",
            "content": content,
            "received_at": datetime.combine(rng.choice(_DAYS), datetime.min.time()),
        }
        for index, content in enumerate(contents)
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all four input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "readings": _generate_readings(rng),
        "reading_feed": _generate_feed(rng),
        "range_requests": _generate_requests(rng),
        "reading_files": _files(rng),
    }
