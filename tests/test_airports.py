"""Check the upload jobs against Python's CSV and JSON parsers, and verify the tables the airport jobs write."""

import csv
import io
import json
import re

import pytest

from aerolag import jobs
from aerolag.plans.airports.imports import import_uploads
from aerolag.plans.serving.places import (
    filter_airports_by_code,
    filter_airports_by_country,
)
from aerolag.plans.serving.schedules import find_flights_between
from aerolag.sources.inputs import read_input
from aerolag.sources.tables import Output
from aerolag.sources.uploads import read_upload_folder
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import make_airport, parse_utc, read_rows, write_tables

HEADER = "name,icao_code,iata_code,latitude_deg,longitude_deg\n"

# Synthetic upload files, some intentionally malformed.
AIRPORT_FILES = {
    "chain.csv": HEADER
    + "A,AAAA,AAA,1,1\nB,AAAA,BBB,1,1\nC,CCCC,BBB,1,1\nD,DLOS,DDD,1,1\nE,dlos,los,0,0",
    "quotes.CSV": HEADER
    + '"North, ""Old""\r\nField",QQQQ,QQQ,"  -90 ",180\r\n\r\n5" Strip,RRRR,RRR,.5,1e1\r\n',
    "header.csv": '\n IATA \t Code ,"Name",extra\nSSS,\N{NO-BREAK SPACE}Padded\N{EM SPACE},x,y\n,,\nshort',
    "numbers.csv": HEADER
    + "F,F,F,90.1,-180.1\nG,G,G,NaN,Infinity\nH,H,H,1d,0x10\nI,IIIII,I,1,1\nJ,J,JJJJ,1,1",
    "cut.csv": HEADER + 'K,K,K,1,1\n"L never, ends\n,L,L,1,1',
    "long.csv": HEADER + f'"{"x, " * 40_000}",M,M,1,1\n' + "N,N,N,1,1\n" * 3000,
    "one.json": '{"name": "O", "icao_code": " O ", "iata_code": "O", "latitude_deg": 1e-05, "longitude_deg": " 2"}',
    "many.v2.Json": '[{}, {"name": "", "latitude_deg": "n/a", "longitude_deg": null}]',
    "cut.json": '[{"name": "P", "icao_code": "P", "iata_code": "P", "latitude_deg": 1, "longitude_deg": 1}, {',
    "empty.csv": "",
    "empty.json": "",
    "old.csv.bak": HEADER + "T,T,T,1,1",
    "csv": HEADER + "U,U,U,1,1",
}
CITY_FILES = {
    "first.csv": "ICAO,City Served\nDLOS,Ikeja\nDABV, Gwagwalada \nDABV,ABUJA\ndkan,Kano\nDKAN,\n",
    "second.json": '[{"icao": " DLOS", "city_served": "ÈKÓ"}, {"icao": "NONE", "city_served": "X"}]',
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    uploads = [
        {
            "upload_id": upload_id,
            "uploaded_at": parse_utc("2025-11-01"),
            "upload_kind": "cities" if name in CITY_FILES else "airports",
            "file_name": name,
            "file_text": text,
        }
        for upload_id, (name, text) in enumerate((AIRPORT_FILES | CITY_FILES).items())
    ]
    airports = [
        make_airport(1, "LOS", "Lagos"),
        make_airport(2, "ABV"),
        make_airport(3, "KAN", "Kano"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("uploads"), airports=airports, airport_uploads=uploads
    )


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_upload(upload):
    name = upload["file_name"].lower()
    text = upload["file_text"]
    if name.endswith(".csv"):
        header, *lines = [
            line for line in csv.reader(io.StringIO(text, newline="")) if line
        ] or [[]]
        return [
            dict(
                zip(
                    ["_".join(cell.lower().split()) for cell in header],
                    line,
                    strict=False,
                )
            )
            for line in lines
        ]
    try:
        parsed = json.loads(text) if name.endswith(".json") else []
    except ValueError:
        return []
    return parsed if isinstance(parsed, list) else [parsed]


def iter_upload_records(data_dir, kind):
    for upload in sorted(
        read_rows(data_dir, "airport_uploads"), key=lambda row: row["upload_id"]
    ):
        for position, record in enumerate(
            parse_upload(upload) if upload["upload_kind"] == kind else []
        ):
            trimmed = {
                name: str(value).strip() or None
                for name, value in record.items()
                if value is not None
            }
            yield upload, position, trimmed


def iter_validated_airports(data_dir):
    for upload, position, record in iter_upload_records(data_dir, "airports"):
        row = {
            "upload_id": upload["upload_id"],
            "record_pos": position,
            "airport_name": record.get("name"),
        }
        row |= {column: record.get(column) for column in ("icao_code", "iata_code")}
        text_columns = {
            "Name": "airport_name",
            "ICAO code": "icao_code",
            "IATA code": "iata_code",
        }
        errors = [
            f"{label} is required"
            for label, column in text_columns.items()
            if row[column] is None
        ]
        for label, limit in (("Latitude", 90), ("Longitude", 180)):
            column = f"{label.lower()}_deg"
            row[column] = (
                float(record[column])
                if re.fullmatch(r"[-+.e\d]+", record.get(column) or "")
                else None
            )
            if row[column] is None:
                errors.append(f"{label} is required")
            elif abs(row[column]) > limit:
                errors.append(f"{label} must be between -{limit} and {limit}")
        yield row | {"errors": errors}


def read_stored_airports(spark, data_dir, out_dir):
    return collect_rows(
        Output(spark, out_dir).working_copy(data_dir, "airports").read()
    )


def test_validation_matches_python_parsers(spark, data_dir):
    assert_same_rows(
        jobs.airport_upload_validation(spark, data_dir),
        list(iter_validated_airports(data_dir)),
    )


def test_files_without_records_are_reported(spark, odd_dir, out_dir):
    jobs.airport_upload_validation(spark, odd_dir, out_dir)
    assert dict(
        Output(spark, out_dir)
        .table("refused_airports_files")
        .read()
        .drop("upload_id")
        .collect()
    ) == {
        "cut.json": "unreadable",
        "empty.csv": "empty",
        "empty.json": "unreadable",
        "old.csv.bak": "unsupported",
        "csv": "unsupported",
    }


def test_file_import_matches_sequential_inserts_and_is_idempotent(
    spark, data_dir, out_dir
):
    airports = read_rows(data_dir, "airports")
    records = list(iter_validated_airports(data_dir))
    expected = []
    existing_codes = {
        (column, row[column])
        for row in airports
        for column in ("icao_code", "iata_code")
    }
    for row in records:
        codes = {(column, row[column]) for column in ("icao_code", "iata_code")}
        if row.pop("errors") or codes & existing_codes:
            continue
        if (
            len(row["airport_name"]) <= 255
            and len(row["icao_code"]) <= 4
            and len(row["iata_code"]) <= 3
        ):
            existing_codes |= codes
            expected.append(row)

    assert_same_rows(jobs.airport_file_import(spark, data_dir, out_dir), expected)
    skipped = collect_rows(Output(spark, out_dir).table("skipped_airports").read())
    assert len(skipped) == len(records) - len(expected)
    assert all(row["reasons"] for row in skipped)

    assert jobs.airport_file_import(spark, data_dir, out_dir).isEmpty()
    stored = read_stored_airports(spark, data_dir, out_dir)
    for column in ("airport_id", "icao_code", "iata_code"):
        assert (
            len({row[column] for row in stored})
            == len(stored)
            == len(airports) + len(expected)
        )


def test_city_update_applies_latest_record_and_preserves_other_columns(
    spark, data_dir, out_dir
):
    latest_by_icao = {}
    for upload, _, record in iter_upload_records(data_dir, "cities"):
        if record.get("icao") and (city := record.get("city_served")):
            is_json = upload["file_name"].lower().endswith(".json")
            latest_by_icao[record["icao"]] = {
                "city": city.lower() if is_json else city,
                "upload_id": upload["upload_id"],
            }
    airports = read_rows(data_dir, "airports")
    expected = [
        {
            "airport_id": row["airport_id"],
            "icao_code": row["icao_code"],
            "old_city": row["city"],
        }
        | latest_by_icao.get(row["icao_code"], {"city": row["city"], "upload_id": None})
        for row in airports
    ]
    assert_same_rows(jobs.airport_city_update(spark, data_dir, out_dir), expected)
    updated = [
        row | {"city": change["city"]}
        for row, change in zip(airports, expected, strict=True)
    ]
    assert_same_rows(read_stored_airports(spark, data_dir, out_dir), updated)


def test_directory_reimport_does_not_duplicate_codes(
    spark, awkward, awkward_dir, out_dir
):
    runs = [
        jobs.airport_directory_import(spark, awkward_dir, out_dir) for _ in range(2)
    ]
    inserted_count = sum(run.filter("outcome = 'inserted'").count() for run in runs)
    stored = read_stored_airports(spark, awkward_dir, out_dir)
    for column in ("airport_id", "icao_code", "iata_code"):
        assert (
            len({row[column] for row in stored})
            == len(stored)
            == len(awkward["airports"]) + inserted_count
        )


def test_country_backfill_updates_only_country_and_reports_unresolved(
    spark, awkward, awkward_dir, out_dir
):
    outcomes = {
        row["iata_code"]: row
        for row in collect_rows(
            jobs.airport_country_backfill(spark, awkward_dir, out_dir)
        )
    }
    expected = [
        row | {"country_code": outcomes[row["iata_code"]]["country_code"]}
        for row in awkward["airports"]
    ]
    assert expected != awkward["airports"]
    assert_same_rows(read_stored_airports(spark, awkward_dir, out_dir), expected)
    unresolved = [
        {"iata_code": code}
        for code, row in outcomes.items()
        if row["outcome"] == "not_found"
    ]
    assert_same_rows(
        Output(spark, out_dir).table("unresolved_airports").read(), unresolved
    )


def test_imports_uploads_from_folder(spark, odd_dir, tmp_path, out_dir):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "exported.csv").write_text(
        HEADER + "Èkó,VVVV,VVV,1,2", encoding="utf-8-sig"
    )
    (folder / "picture.png").write_bytes(b"\xff\xfe")
    output = Output(spark, out_dir)
    uploads_df = read_upload_folder(spark, folder, "airports")
    inserted_df = import_uploads(
        uploads_df, output.working_copy(odd_dir, "airports"), output
    )
    assert [row.airport_name for row in inserted_df.collect()] == ["Èkó"]


def test_find_flights_between_filters_to_requested_day(spark, awkward, awkward_dir):
    day = parse_utc("2025-10-31").date()
    route_flights = [
        row
        for row in awkward["flights"]
        if row["origin"] == "LOS" and row["dest"] in ("ABV", "PHC")
    ]
    expected = sorted(
        (row["sched_dep"], row["airline_name"], row["flight_id"])
        for row in route_flights
    )
    df = find_flights_between(
        read_input(spark, awkward_dir, "flights"), ["LOS"], ["ABV", "PHC"], day
    )
    assert [row.flight_id for row in df.collect()] == [
        flight_id for ts, _, flight_id in expected if ts.date() == day
    ]


def test_filters_airports_by_code_and_by_country(spark, odd_dir):
    airports_df = read_input(spark, odd_dir, "airports")
    assert [
        row.city for row in filter_airports_by_code(airports_df, "KAN", "los").collect()
    ] == ["Kano"]
    assert [
        row.iata_code for row in filter_airports_by_country(airports_df).collect()
    ] == ["KAN", "LOS", "ABV"]
