import csv
import io
import json
import math
import re

import pytest

from chartlens import GenreRule
from chartlens.queries.jobs import chart_csv_ingest, track_csv_conform
from chartlens.queries.quality import upload_reconciliation
from chartlens.runtime.scratch import create_local_df
from chartlens.sources import inputs
from chartlens.sources.csv_files import write_csv
from chartlens.sources.marts import MART_SCHEMAS, read_mart, read_marts, write_marts
from chartlens.sources.publishing import read_table
from chartlens.sources.schemas import (
    CSV_UPLOADS,
    GENRE_KPIS,
    LONG,
    MARKET_TRENDS,
    TEXT,
    struct_of,
)
from chartlens.sources.uploads import parse_chart_records
from tests.messy_tables import BOM, TITLES
from tests.support import (
    make_df,
    make_chart_entry,
    link,
    read_raw_rows,
    rows,
    write_tables,
)

NUMERIC_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def reference_parse_uploads(data_dir: str, kind: str):
    """Yield (file ID, record number, fields by header name); fields is None if malformed."""
    for upload in read_raw_rows(data_dir, "csv_uploads"):
        buffer = io.StringIO(upload["content"].removeprefix(BOM), newline="")
        records = [
            record for record in csv.reader(buffer) if record and upload["kind"] == kind
        ]
        for record_no, record in enumerate(records[1:], start=1):
            header, fields = records[0], {}
            for name, value in zip(header, record + [""] * len(header)):
                fields.setdefault(name, value or None)
            yield upload["file_id"], record_no, (
                fields if len(record) <= len(header) else None
            )


def test_chart_upload_parsing_matches_csv_module(spark, any_dir, tmp_path):
    columns = "title rank date artist url region chart trend streams".split()
    expected = sorted(
        (file_id, record_no, *map((fields or {}).get, columns), fields is None)
        for file_id, record_no, fields in reference_parse_uploads(any_dir, "charts")
    )
    assert rows(chart_csv_ingest(spark, any_dir, str(tmp_path))) == expected
    stored = rows(read_table(spark, f"{tmp_path}/chart_records"))
    assert stored == [record[:-1] for record in expected if not record[-1]]
    quarantined = rows(read_table(spark, f"{tmp_path}/malformed_records"))
    assert [record[:2] for record in quarantined] == [r[:2] for r in expected if r[-1]]
    contents = {
        row["file_id"]: row["content"] for row in read_raw_rows(any_dir, "csv_uploads")
    }
    assert all(f"\n{text}" in contents[file_id] for file_id, _, text in quarantined)


def test_track_upload_parsing_matches_csv_module(spark, any_dir):
    def conform_record(fields: dict) -> tuple:
        def get_field(*aliases: str) -> str | None:
            return next((fields[alias] for alias in aliases if alias in fields), None)

        def parse_clamped(*aliases: str, low=0, high=1) -> float | None:
            numeric_match = NUMERIC_PATTERN.fullmatch(get_field(*aliases) or "")
            is_finite = numeric_match and math.isfinite(float(numeric_match[0]))
            return min(max(float(numeric_match[0]), low), high) if is_finite else None

        id_match = re.search(
            "track/([A-Za-z0-9]+)", get_field("Uri", "uri", "url", "URL") or ""
        )
        return (
            id_match and id_match[1],
            get_field("Genre", "genre"),
            parse_clamped("danceability"),
            parse_clamped("energy"),
            parse_clamped("acousticness", "acoustics", "Acoustics"),
            parse_clamped("valence"),
            parse_clamped("tempo", low=30, high=250),
            parse_clamped("speechiness"),
            parse_clamped("instrumentalness"),
            parse_clamped("liveness", "liveliness", "Liveliness"),
        )

    records = reference_parse_uploads(any_dir, "tracks")
    expected = sorted(
        (file, n, *conform_record(fields)) for file, n, fields in records if fields
    )
    assert rows(track_csv_conform(spark, any_dir)) == expected


def test_uploads_are_reconciled_against_first_entry_per_key(spark, tmp_path):
    existing = [
        make_chart_entry(1, "a"),
        make_chart_entry(2, "a", streams="5"),
        make_chart_entry(3, "b", streams=None),
    ]
    incoming = [
        ("a", "100"),
        ("a", ""),
        ("a", "5"),
        ("a", "5"),
        ("b", "7"),
        ("c", "1"),
        (None, "1"),
    ]
    records = [
        f"2017-01-01,Germany,{link(track)},{streams}" for track, streams in incoming
    ]
    content = "\n".join(
        ["date,region,url,streams", *records, f"2017-01-01,Peru,{link('a')},1"]
    )
    upload = {"file_id": 9, "kind": "charts", "content": content}
    data_dir = write_tables(tmp_path, chart_entries=existing, csv_uploads=[upload])
    count_cols = ("new_lines", "confirming_lines", "filling_lines", "conflicting_lines")
    assert rows(upload_reconciliation(spark, data_dir), "file_id", *count_cols) == [
        (9, 1, 2, 1, 2)
    ]


def test_logs_track_files_without_id_column(spark, sample_dir, caplog):
    track_csv_conform(spark, sample_dir)
    assert "have no id column" in caplog.text


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    upload = {
        "file_id": 1,
        "kind": "charts",
        "content": 'title\n"' + '"",\n' * 200_000 + '"',
    }
    records_df = parse_chart_records(make_df(spark, [upload], CSV_UPLOADS))
    assert rows(records_df, "title") == [('",\n' * 200_000,)]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        *TITLES,
        "\r",
        "\r\n",
        "a\r",
        "\ttab\t",
        '\\"',
        "null",
        "\x00nul",
        BOM + "a",
        "\x85",
    ]
    schema = struct_of(first=TEXT, number=LONG, last=TEXT)
    source_df = create_local_df(
        spark, [(text, n, text) for n, text in enumerate(texts)], schema
    )
    write_csv(source_df, f"{tmp_path}/texts")
    loaded_df = read_mart(spark, f"{tmp_path}/texts", schema)
    expected = [(n, text or None, text or None) for n, text in enumerate(texts)]
    assert rows(loaded_df, "number", "first", "last") == expected


def test_legacy_exports_load_by_column_name(spark, tmp_path):
    for name in ("charts_enriched", "high_potential_tracks"):
        header = ",".join(MART_SCHEMAS[name].names).replace("popularity", "Popularity")
        (tmp_path / f"{name}.csv").write_text(re.sub("chart_|mean_", "", header) + "\n")
    header = ",".join(reversed(GENRE_KPIS.names)).replace(
        "index_growth", "index_growth_2017_2021"
    )
    record = "120.0,36.0,70.0,1.5,120.004,0.01,7.5,Pop,Pop,2018,BR"
    (tmp_path / "genre_kpis.csv").write_text(
        f"{header},x\r\n{record},1\r\n", encoding="utf-8-sig"
    )

    marts = read_marts(spark, str(tmp_path))
    assert marts.keys() == MART_SCHEMAS.keys() - {"market_trends"}
    assert all(mart.schema == MART_SCHEMAS[name] for name, mart in marts.items())
    assert rows(marts["genre_kpis"], "market", "year", "index_growth") == [
        ("BR", 2018, 120.004)
    ]


def test_errors_list_missing_marts_and_columns(spark, tmp_path):
    write_marts({"genre_kpis": create_local_df(spark, [], GENRE_KPIS)}, str(tmp_path))
    with pytest.raises(
        FileNotFoundError, match="charts_enriched, high_potential_tracks$"
    ):
        read_marts(spark, str(tmp_path))
    (tmp_path / "trends.csv").write_text("year,market\n")
    with pytest.raises(ValueError, match="total_streams, market_share_percent"):
        read_mart(spark, f"{tmp_path}/trends.csv", MARKET_TRENDS)


@pytest.mark.parametrize("title", ['A, "B"', "A\nB"])
def test_row_ids_follow_file_and_line_order(spark, tmp_path, configure, title):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, numbers in {
        "a": range(50),
        "b": range(50, 900),
        "c": range(900, 1000),
    }.items():
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file).writerow(["date", "region", "url", "title", "streams"])
            csv.writer(file).writerows(
                ["2017-01-01", "Germany", "", title, n] for n in numbers
            )
    charts_df = inputs.read_charts(spark, str(tmp_path))
    ordered_rows = [row[1:] for row in rows(charts_df, "row_id", "title", "streams")]
    assert ordered_rows == [(title, str(n)) for n in range(1000)]
    assert len(charts_df.inputFiles()) > 3


def test_rejects_invalid_chart_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        inputs.read_charts(spark, f"{tmp_path}/a.csv")
    (tmp_path / "a.csv").write_text("date,region,url\n")
    with pytest.raises(ValueError, match="no column for streams"):
        inputs.read_charts(spark, f"{tmp_path}/a.csv")
    (tmp_path / "a.csv").write_text("date,region,url,streams\n")
    (tmp_path / "b.csv").write_text("region,date,url,streams\n")
    with pytest.raises(ValueError, match="header of the other files"):
        inputs.read_charts(spark, str(tmp_path))


def test_track_columns_resolve_to_preferred_header_alias(spark, tmp_path):
    (tmp_path / "db.csv").write_text(
        'URL,uri,genre,Genre,Acoustics\nA,B,c,"d,""e""\nf",NA\n'
    )
    tracks_df = inputs.read_track_database(spark, f"{tmp_path}/db.csv")
    assert rows(tracks_df, "uri", "genre", "acoustics", "tempo") == [
        ("B", 'd,"e"\nf', "NA", None)
    ]


def test_optional_input_can_be_missing_or_empty(spark, tmp_path, caplog):
    assert inputs.read_track_features(spark, f"{tmp_path}/features.csv").isEmpty()
    assert "features.csv is missing" in caplog.text
    (tmp_path / "features.csv").touch()
    assert inputs.read_track_features(spark, f"{tmp_path}/features.csv").isEmpty()


def test_json_rules_preserve_order(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(
        json.dumps({"zouk": "Latin", "axé": "Pop"}, ensure_ascii=False), "utf-8"
    )
    expected = (GenreRule(1, "zouk", "Latin"), GenreRule(2, "axé", "Pop"))
    assert inputs.read_rules(spark, str(path)) == expected
