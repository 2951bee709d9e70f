"""Helpers for writing input tables from Python rows and reading them back."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolag.sources.inputs import SCHEMAS, input_path


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of ``table_name``, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            Path(input_path(str(data_dir), table_name)),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def make_airport(
    airport_id: int, iata_code: str, city: str | None = None, **overrides
) -> dict:
    return {
        "airport_id": airport_id,
        "airport_name": f"{iata_code} Airport",
        "country_code": "NG",
        "city": city,
        "icao_code": f"D{iata_code}",
        "iata_code": iata_code,
        "latitude_deg": 6.5,
        "longitude_deg": 3.3,
    } | overrides


def make_flight(
    flight_id: int,
    sched_dep: datetime,
    origin: str = "LOS",
    dest: str = "ABV",
    **overrides,
) -> dict:
    return {
        "flight_id": flight_id,
        "flight_number": f"Q7{flight_id}",
        "airline_name": "QUILL AIR",
        "airline_icao": "QLA",
        "airline_iata": "Q7",
        "sched_dep": sched_dep,
        "origin": origin,
        "dest": dest,
    } | overrides


def make_reading(
    weather_id: int, observed_at: datetime, iata_code: str = "LOS", **overrides
) -> dict:
    return {
        "weather_id": weather_id,
        "resolved_address": f"address {weather_id}",
        "icao_code": f"D{iata_code}",
        "iata_code": iata_code,
        "observed_at": observed_at,
    } | overrides


def make_message(
    message_id: int,
    topic: str,
    payload: str | None,
    published_at: datetime | None = None,
) -> dict:
    published_at = published_at or parse_utc("2025-11-03T00:00")
    return {
        "message_id": message_id,
        "published_at": published_at,
        "topic": topic,
        "payload": payload,
    }
