"""Test data generators. All rows are synthetic, and many string values are deliberately malformed."""

import datetime as dt
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.sources.schemas import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    CITIES,
    CONDITIONS,
    LINES,
    PRODUCTS,
    SCHEMAS,
    USERS,
)

EPOCH = dt.datetime(1970, 1, 1)

# Date boundaries (midnight) at which at least one job changes behaviour.
BOUNDARY_DATES = [
    dt.datetime(2024, *month_day)
    for month_day in ((2, 6), (2, 26), (3, 4), (3, 11), (3, 14), (3, 15), (3, 17))
]


def to_epoch_millis(timestamp: dt.datetime | str) -> int:
    timestamp = (
        dt.datetime.fromisoformat(timestamp)
        if isinstance(timestamp, str)
        else timestamp
    )
    return (timestamp - EPOCH) // dt.timedelta(milliseconds=1)


def make_action(session: str | None, event_time: str | None, **fields: object) -> dict:
    """Build an action record. It has no action type unless ``fields`` sets the columns for one."""
    row = {
        "date": event_time and event_time[:10],
        "user_id": 1,
        "session_id": session,
        "page_id": 1,
        "action_time": event_time,
    }
    return (
        row | {"click_category_id": -1, "click_product_id": -1, "city_id": 1} | fields
    )


def click(
    event_time: str,
    user_id: str,
    ad: str = "1",
    area: str = "north",
    arrival: str | None = None,
) -> dict:
    """Build an ad-log record without a log partition or offset."""
    arrival_time = dt.datetime.fromisoformat(arrival or event_time)
    return {
        "arrival_time": arrival_time,
        "value": f"{to_epoch_millis(event_time)} {area} town {user_id} {ad}",
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def append_table_file(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> str:
    """Append a Parquet file with a later mtime than the table's existing files, and return ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    if isinstance(rows, list):
        positions = (
            {"log_partition": 0, "log_offset": file_index * 1000 + row_index}
            for row_index in range(len(rows))
        )
        rows = to_arrow_table(
            table_name, [position | row for position, row in zip(positions, rows)]
        )
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (path.stat().st_mtime + file_index,) * 2)
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    """Write all eight tables as Parquet and return ``data_dir``."""
    rng = random.Random(seed)
    tables = {
        ACTIONS: _generate_actions(rng),
        AD_LOG: _generate_ad_log(rng),
        LINES: _generate_text_lines(rng),
    } | _generate_dimension_tables(rng)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def _generate_actions(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(260):
        is_guest = i % 3 == 0
        user_id = 42 if is_guest else rng.randint(1, 30)
        edge_case_ids = [None, "", " ", "S_1", "s_1", f"s_{i - 1}"]
        session_id = (
            "guest"
            if is_guest
            else _maybe_inject_edge_case(rng, f"s_{i}", edge_case_ids)
        )
        event_time = rng.choice(BOUNDARY_DATES) + dt.timedelta(
            seconds=rng.choice([-1800, -900, -61, -2, 0, 899, 7200])
        )
        gap_seconds = (
            [0, 1, 2] if i % 40 == 1 else [0, 0, 1, 1, 9, 59, 60, 900, 1800, 1801]
        )
        for _ in range(70 if i % 40 == 1 else rng.choice([1, 2, 4, 10, 16])):
            event_time += dt.timedelta(seconds=rng.choice(gap_seconds))
            rows += [
                _generate_edge_case_action(rng, session_id, user_id, event_time)
            ] * _maybe_inject_edge_case(rng, 1, [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_edge_case_action(
    rng: random.Random, session_id: str | None, user_id: int, event_time: dt.datetime
) -> dict:
    def generate_ids() -> str:
        edge_case_ids = ["", "02", " 2", "é", "-2"]
        tokens = [
            _maybe_inject_edge_case(rng, str(rng.randint(1, 8)), edge_case_ids)
            for _ in range(rng.randint(1, 4))
        ]
        return _maybe_inject_edge_case(
            rng, ",".join(tokens), [None, "", " \t", ",", "1\n"]
        )

    def generate_product_ids() -> str:
        return _maybe_inject_edge_case(
            rng, generate_ids(), [",".join(map(str, rng.sample(range(1, 80), 45)))]
        )

    def generate_fields(action_type: str) -> dict:
        if action_type == "click":
            category_id = _maybe_inject_edge_case(
                rng, rng.randint(1, 12), [None, -1, 0, -2]
            )
            product_id = _maybe_inject_edge_case(rng, rng.randint(1, 24), [None, -1])
            return {"click_category_id": category_id, "click_product_id": product_id}
        if action_type == "search":
            keywords = [
                "tea",
                " Tea\n",
                "TEA",
                "t ea",
                "Éclair",
                "茶",
                "😀",
                "\uffff",
                " ",
            ]
            return {"search_keyword": rng.choice(keywords)}
        return {
            f"{action_type}_category_ids": generate_ids(),
            f"{action_type}_product_ids": generate_product_ids(),
        }

    time_str = str(event_time)
    edge_case_times = [
        None,
        "",
        time_str + "\n",
        time_str + ".5",
        time_str.replace(" ", "T"),
    ]
    edge_case_times += ["2024-02-30 10:00:00", "0000-01-01 00:00:00"]
    edge_case_times += [
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "٢٠٢٤-03-01 10:00:00",
        "1969-12-31 23:59:59",
    ]
    row = make_action(
        session_id,
        _maybe_inject_edge_case(rng, time_str, edge_case_times),
        date=_maybe_inject_edge_case(
            rng,
            time_str[:10],
            [None, "", time_str[:10].replace("-", "/"), "2024-02-30", "2024-03-12"],
        ),
        user_id=user_id,
        page_id=int(rng.expovariate(0.25)),
        city_id=_maybe_inject_edge_case(rng, rng.randint(1, 7), [None, 99]),
    )
    for _ in range(_maybe_inject_edge_case(rng, 1, [0, 2])):
        row |= generate_fields(
            rng.choice(["click", "click", "click", "search", "order", "pay"])
        )
    return row


def _generate_ad_log(rng: random.Random) -> list[dict]:
    records, offsets = [], [0, 65_400, 4_000_000_000]
    arrival_time = BOUNDARY_DATES[4] - dt.timedelta(minutes=20)
    for i in range(1500):
        if i in (500, 1000):
            arrival_time = max(
                arrival_time, BOUNDARY_DATES[4 + i // 500] - dt.timedelta(minutes=20)
            )
        arrival_time += dt.timedelta(
            milliseconds=rng.choice([0, 0, 0, 0, 0, 500, 500, 1000, 5000, 5000, 60_000])
        )
        partition = rng.randrange(len(offsets))
        value = _generate_edge_case_ad_line(rng, to_epoch_millis(arrival_time))
        for _ in range(_maybe_inject_edge_case(rng, 1, [2])):
            offsets[partition] += _maybe_inject_edge_case(rng, 1, [2, 40])
            position = {"log_partition": partition, "log_offset": offsets[partition]}
            record = position | {"arrival_time": arrival_time, "value": value}
            records += [record] * _maybe_inject_edge_case(rng, 1, [2, 3])
    return sorted(
        records,
        key=lambda record: (
            record["arrival_time"],
            record["log_partition"],
            record["log_offset"],
        ),
    )


def _generate_edge_case_ad_line(rng: random.Random, arrival_ms: int) -> str | None:
    event_ms = arrival_ms - _maybe_inject_edge_case(
        rng, 0, [1, 60_000, 60_001, 600_000, 600_001, -600_000, -600_001, 86_400_000]
    )
    area = _maybe_inject_edge_case(
        rng,
        rng.choice(["north", "north", "Up_land", "霭汐"]),
        ["", "null", "NORTH", "Up"],
    )
    frequent_user_id = str(rng.randint(1, 6))
    random_user_id = _maybe_inject_edge_case(
        rng, str(rng.randint(1, 30)), ["", "07", "a_b"]
    )
    user_id = rng.choice(["42", frequent_user_id, random_user_id])
    ad_id = _maybe_inject_edge_case(
        rng, rng.choice(["1", "1", "2", "10"]), ['"', "\\", "é", "02"]
    )
    line = f"{_maybe_inject_edge_case(rng, event_ms, [event_ms // 1000])} {area} {_maybe_inject_edge_case(rng, 'town', ['', 'land_town'])} {user_id} {ad_id}"
    malformed_lines = [None, "", "  ", " " + line, line + "  ", line + " more"]
    malformed_lines += [line.replace(" ", "\t"), "9" + line, "x" + line[1:]]
    return _maybe_inject_edge_case(
        rng,
        line,
        [
            *malformed_lines,
            f"{event_ms} north town 1 ",
            f"{event_ms} north town 1  more",
            f"-{line[1:]}",
        ],
    )


def _generate_text_lines(rng: random.Random) -> list[dict]:
    arrival_times = sorted(
        BOUNDARY_DATES[0] + dt.timedelta(milliseconds=500 * rng.randrange(40))
        for _ in range(200)
    )
    return [
        {
            "arrival_time": arrival_time,
            "value": rng.choice(["a b", "a b ", "A b", "a", "", " "]),
        }
        for arrival_time in arrival_times
    ]


def _generate_dimension_tables(rng: random.Random) -> dict[str, list[dict]]:
    cities = zip(
        ["town", "town", "two words", None, "é_é", ""],
        ["north", "south", "north", "south", None, "east"],
    )
    conditions = [
        '{"startDate":"2024-02-06","endDate":"2024-02-06"}',
        '{"startDate":"2024-03-04","endDate":"2024-03-14","note":[1]}',
        '{"startDate":"2024-02","endDate":"2024-03-11\'"}',
        '{"startDate":"2024","endDate":"2024"}',
        '{"startDate":"2023-01-01","endDate":"2025"}',
        '{"startDate":"2024-03-15","endDate":"2024-03-01"}',
        '{"startDate":"2024-03-11"}',
        '{"startDate":null,"endDate":"2024-02-26"}',
        '{"startDate":" \\t","endDate":""}',
        "{}",
        '{"startDate":20240311}',
        '{"startDate":',
        "{} {}",
        "[]",
        "",
        None,
    ]
    return {
        USERS: [
            {
                "user_id": user_id,
                "age": rng.choice([None, -1, 0, 1, 19, 20, 35, 120, 121]),
                "professional": rng.choice([None, "", " Cook ", "cook", "smith"]),
                "gender": rng.choice([None, " ", "F", "f", "m"]),
            }
            for user_id in range(1, 27)
        ],
        PRODUCTS: [
            {
                "product_id": product_id,
                "product_name": rng.choice([None, 'a, "b"', "cup"]),
                "extend_info": rng.choice([None, "", "own", "Own", "unknown"]),
            }
            for product_id in range(1, 20)
        ],
        CITIES: [
            {"city_id": city_id, "city_name": name, "area": area}
            for city_id, (name, area) in enumerate(cities, 1)
        ],
        BLACKLIST: [
            {"user_id": user_id} for user_id in ("3", "5 ", "07", "20", "nobody")
        ],
        CONDITIONS: [
            {"condition_id": condition_id, "params_json": params_json}
            for condition_id, params_json in enumerate(conditions)
        ],
    }


def _maybe_inject_edge_case(
    rng: random.Random, default: object, edge_cases: list
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default
