"""Small test tables of edge cases that commonly break jobs. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from habitscore.models.network import Layout
from habitscore.operators.exports import EXPORTED_COLUMNS
from habitscore.schema import (
    DERIVED_FEATURES,
    PROBABILITIES,
    STATIC_FEATURES,
    STEP_FEATURES,
    TABLE_SCHEMAS,
)

WALK_IN_CLIENT_ID = 9_999_999_999
CLIENT_IDS = (-7, 0, 2**63 - 1, *range(1, 60))
GENDERS = ("男性", "女性", "男性", "女性", "男性 ", "　女性", "", "x" * 300, None)
GYM_LABELS = {
    1: "central",
    2: "coast",
    3: "central",
    4: "Central",
    5: "coast ",
    6: None,
    7: "hills",
    8: "unvisited",
}

# Boundary values around cutoffs and run times, DST gaps and overlaps, and year boundaries.
EDGE_CASE_TIMESTAMPS = (
    datetime(2024, 1, 24),
    datetime(2024, 1, 24, microsecond=1),
    datetime(2024, 1, 28),
    datetime(2023, 7, 1),
    datetime(2023, 7, 31),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 30),
)
RUN_TIMESTAMPS = (
    datetime(2023, 2, 10, 2, 30),
    datetime(2023, 7, 1),
    datetime(2023, 10, 20, 1, 2, 3, 456789),
    datetime(2024, 1, 2),
)
VALID_EXPORT_LINE = (
    "5,2022-03-13 02:30:00,41.0,男性,2,2022,1,3,7,1.5,60,2.5e0,0.5,0.25,12,1"
)


def _maybe_inject_edge_case(rng, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else value


def _sample_client_id(rng):
    """Sample a skewed client ID: the walk-in client gets a third of the rows, and many clients get only a few."""
    if rng.random() < 1 / 3:
        return WALK_IN_CLIENT_ID
    return _maybe_inject_edge_case(
        rng, CLIENT_IDS[int(len(CLIENT_IDS) * rng.random() ** 2.5)], None
    )


def _generate_visits(rng):
    for visit_id in rng.sample(range(-50, 5000), 1500):
        client_id = _sample_client_id(rng)
        label = (client_id or 0) % 3
        visited_at = datetime(2023, 1, 1) + timedelta(hours=6 * rng.randrange(1600))
        yield {
            "visit_id": visit_id,
            "client_id": client_id,
            "visit_date": _maybe_inject_edge_case(
                rng,
                _maybe_inject_edge_case(rng, visited_at, *EDGE_CASE_TIMESTAMPS),
                None,
            ),
            "age_at_enrollment": _maybe_inject_edge_case(
                rng, 30.0 + label, None, math.nan, math.inf, -1.0
            ),
            "gender": rng.choice(GENDERS),
            "hour": _maybe_inject_edge_case(rng, visited_at.hour, None),
            "year": _maybe_inject_edge_case(rng, visited_at.year, None),
            "quarter": 2,
            "month": _maybe_inject_edge_case(rng, visited_at.month, None),
            "gym_id": _maybe_inject_edge_case(
                rng, rng.choice((1, 1, 2, 2, 3, 4, 5, 6, 7)), None, 0
            ),
            **{
                name: _maybe_inject_edge_case(
                    rng,
                    round(rng.gauss(1 + label, 0.7), 3),
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                )
                for name in DERIVED_FEATURES
            },
            "attendance_ratio": _maybe_inject_edge_case(rng, 0.1, None, math.inf),
            "category_id": _maybe_inject_edge_case(rng, label, None, -1, 10, 0, 1, 2),
        }


def _generate_checkins(rng):
    """Yield skewed check-ins: a third of the rows duplicate one record, and a third of the records share a gym and hour."""
    for checkin_id in range(1200):
        entered_at = datetime(2024, 11, 1) + timedelta(minutes=30 * rng.randrange(4400))
        gym_id = rng.randrange(1, 4)
        if rng.random() < 1 / 3:
            entered_at = datetime(2024, 12, 30, 18, rng.randrange(60))
            gym_id = 1
        entered_at = _maybe_inject_edge_case(rng, entered_at, *EDGE_CASE_TIMESTAMPS)
        duration = timedelta(
            seconds=_maybe_inject_edge_case(rng, rng.uniform(600, 9000), 0, -60, 90_000)
        )
        record = {
            "checkin_id": checkin_id,
            "client_id": _sample_client_id(rng),
            "gym_id": _maybe_inject_edge_case(rng, gym_id, None, 0),
            "entered_at": _maybe_inject_edge_case(rng, entered_at, None),
            "left_at": _maybe_inject_edge_case(rng, entered_at + duration, None),
            "received_at": _maybe_inject_edge_case(
                rng,
                entered_at + timedelta(hours=3),
                datetime(2025, 1, 1),
                datetime(2025, 3, 1),
            ),
            "note": _maybe_inject_edge_case(rng, None, 'a "quoted",\nnote'),
        }
        yield from [record] * (
            600 if checkin_id == 5 else _maybe_inject_edge_case(rng, 1, 2, 3)
        )


def _members(rng):
    for client_id in (WALK_IN_CLIENT_ID, *CLIENT_IDS[:-8], 777):
        yield {
            "client_id": client_id,
            "age_at_enrollment": _maybe_inject_edge_case(
                rng, float(rng.randrange(18, 70)), None, math.nan
            ),
            "gender": rng.choice(GENDERS),
            "home_gym_id": _maybe_inject_edge_case(
                rng, rng.choice((1, 1, 1, 2, 6)), None, 0
            ),
            "enrolled_on": date(2020, 1, 1),
            "category_id": _maybe_inject_edge_case(rng, client_id % 3, None, 10),
            "remarks": None,
        }


def _generate_earlier_members(members):
    """Yield an earlier snapshot of ``members`` that differs by inserts, deletes, updates and representation-only changes."""
    overrides = (
        {},
        {"gender": "男性 "},
        {"category_id": None},
        {"home_gym_id": 5},
        {"age_at_enrollment": math.nan},
    )
    for i, member in enumerate(members):
        if member["age_at_enrollment"] is None:
            yield member | overrides[-1]
        elif i % 7 != 2:
            yield member | overrides[i % len(overrides)]
    yield from ({"client_id": client_id} for client_id in CLIENT_IDS[-4:])


def _generate_client_scores(rng):
    valid_scores = (
        (0.7, 0.2, 0.1),
        (0.4, 0.4, 0.2),
        (0.1, 0.45, 0.45),
        (0.0, 0.0, 1.0),
        (0.45, 0.1, 0.45),
        (0.2, 0.3, 0.5),
    )
    invalid_scores = (
        (None, 0.5, 0.5),
        (0.5, math.nan, 0.5),
        (1.2, 0.0, 0.0),
        (0.6, -0.1, 0.5),
        (0.0, 0.0, math.inf),
    )
    for run_timestamp in RUN_TIMESTAMPS:
        for client_id in (WALK_IN_CLIENT_ID, 777, *rng.sample(CLIENT_IDS, 45)):
            probabilities = rng.choice(
                invalid_scores
                if rng.random() < 0.15 and client_id != WALK_IN_CLIENT_ID
                else valid_scores
            )
            row = {
                "client_id": client_id,
                **dict(zip(PROBABILITIES, probabilities, strict=True)),
                "inference_date": run_timestamp,
            }
            yield from [row] * _maybe_inject_edge_case(rng, 1, 2, 20)


def make_export_line(names=EXPORTED_COLUMNS, **overrides):
    """Return a CSV header and data line, using valid defaults unless the columns or values are overridden."""
    values = (
        dict(zip(EXPORTED_COLUMNS, VALID_EXPORT_LINE.split(","), strict=True))
        | overrides
    )
    return ",".join(names), ",".join(values.get(name, "9") for name in names)


def _generate_visit_exports():
    # Synthetic field values, including deliberately malformed ones.
    edge_case_fields = {
        "client_id": (
            "",
            "-0",
            "007",
            "+5",
            " 5",
            "5\n",
            "5.0",
            "５",
            "9223372036854775807",
            "9223372036854775808",
        ),
        "hour": ("", "-2147483648", "2147483648", "1e1", "-"),
        "gym_density": ("", "NaN", "-NaN", "nan", "Infinity", "-Infinity", "inf"),
        "attendance_ratio": ("7.", ".5", "1E+2", "1e", "5d", "0x10"),
        "gender": ("", " ", '"女性"', "NaN", "a\nb"),
        "visit_date": (
            *(
                "",
                "2024-02-29",
                "2022-02-29",
                "0000-01-01",
                "2022-3-4",
                "2022-03-04T10:00:00",
                "2022-03-04 10:00",
            ),
            *(
                "2022-03-04 24:00:00",
                "2022-03-04 23:59:60",
                "2022-03-04 10:00:00.5",
                "2022-03-04 ",
            ),
        ),
    }
    header, line = make_export_line()
    lines = [
        make_export_line(**{name: value})
        for name, values in edge_case_fields.items()
        for value in values
    ]
    lines += [
        (header, text)
        for text in (line, line, None, "", header, line + ",", line[:20], "," * 15)
    ]
    lines += [
        make_export_line(names)
        for names in (
            ("row_number", *EXPORTED_COLUMNS[::-1]),
            ("extra", "extra", *EXPORTED_COLUMNS, ""),
            (*EXPORTED_COLUMNS, "hour"),
            ("hour", *EXPORTED_COLUMNS[1:]),
            ("Client_id", *EXPORTED_COLUMNS[1:]),
            EXPORTED_COLUMNS[:-1],
            ("",),
        )
    ]
    return [
        {"line_id": line_id, "header_text": names, "line_text": text}
        for line_id, (names, text) in enumerate(lines)
    ]


def _generate_scalers():
    """Yield scaler rows with reversed slots, since readers must take the feature order from the table."""
    for scaler, names in (("step", STEP_FEATURES), ("static", STATIC_FEATURES)):
        for slot, name in enumerate(reversed(names)):
            mean = {"year": 2023.0, "age_at_enrollment": 35.0, "hour": 10.0}.get(
                name, 1.5
            )
            yield {
                "feature": name,
                "scaler": scaler,
                "slot": slot,
                "mean": mean,
                "scale": 0.8 + slot,
            }


def _generate_network_weights():
    rng = np.random.default_rng(5)
    for name, shape in Layout().shapes.items():
        yield {
            "tensor": name,
            "shape": shape,
            "weights": rng.uniform(-0.15, 0.15, math.prod(shape)).tolist(),
        }


def generate_edge_case_tables():
    """Return all edge-case tables as lists of row dictionaries, keyed by table name."""
    rng = random.Random(11)
    visits = list(_generate_visits(rng))
    checkins = list(_generate_checkins(rng))
    members = list(_members(rng))
    return {
        "visits": visits,
        "checkins": checkins,
        "members": members,
        "earlier_members": list(_generate_earlier_members(members)),
        "client_scores": list(_generate_client_scores(rng)),
        "visit_exports": _generate_visit_exports(),
        "gyms": [
            {"gym_id": gym_id, "gym_label": label, "gym_name": "Gym"}
            for gym_id, label in GYM_LABELS.items()
        ],
        "saved_scalers": list(_generate_scalers()),
        "saved_network": list(_generate_network_weights()),
    }


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark, table_name, rows):
    """Create a DataFrame with the table's declared schema. Missing columns are filled with null."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, tables):
    """Write tables with their columns in reverse order, since readers must resolve columns by name."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(name, rows).select(TABLE_SCHEMAS[name].names[::-1]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
