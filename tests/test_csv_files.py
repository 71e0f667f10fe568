"""Tests that CSV parsing is independent of input splits. All test data is synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from chartlens.runtime.scratch import create_local_df
from chartlens.sources import inputs
from chartlens.sources.csv_files import write_csv
from chartlens.sources.marts import read_mart
from chartlens.sources.schemas import LONG, MARKET_TRENDS, TEXT, struct_of
from tests.messy_tables import BOM
from tests.support import rows

HEADER = "streams,title,date,region,url"
FIELDS = [
    "",
    "plain",
    "é😀",
    '12" mix',
    '"a,b"',
    '"a\nb"',
    '"\r\n\n"',
    '""""',
    '"x"",\n""y"',
]
FIELDS += ['"' + "no quote on this line\n" * 40 + '"']


def split_size_conf(size_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(size_bytes),
        "spark.sql.files.openCostInBytes": str(size_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }


@pytest.mark.parametrize("size", [300, 4000, 10**7])
def test_handles_mixed_line_endings_multiline_and_extra_fields(
    spark, tmp_path, configure, size
):
    rng = Random(0)
    data = [[str(n), *rng.choices(FIELDS, k=rng.randint(0, 5))] for n in range(80)]
    records = list(map(",".join, data))
    line_endings = ["\n", "\r\n", "\n\r\n"]
    text = "".join(record + rng.choice(line_endings) for record in [HEADER, *records])
    (tmp_path / "charts.csv").write_bytes((BOM + text.rstrip()).encode())
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))

    configure(split_size_conf(size))
    loaded = inputs.load_charts(spark, f"{tmp_path}/charts.csv")
    assert rows(
        loaded.rows, "row_id", "streams", "title", "chart_date", "region", "url"
    ) == [
        (row_id, *[field or None for field in fields], *[None] * (5 - len(fields)))
        for row_id, fields in enumerate(expected, start=1)
        if len(fields) <= 5
    ]
    malformed = [
        (n + 1, records[n]) for n, fields in enumerate(expected) if len(fields) > 5
    ]
    assert malformed and rows(loaded.malformed) == malformed


def test_single_multiline_mart_file_is_read_in_parallel(spark, tmp_path, configure):
    schema = struct_of(n=LONG, title=TEXT)
    data = [(n, f'a\n"{n}"\r\nb') for n in range(500)]
    write_csv(create_local_df(spark, data, schema).coalesce(1), f"{tmp_path}/mart")
    configure(split_size_conf(1000))
    mart_df = read_mart(spark, f"{tmp_path}/mart", schema)
    assert rows(mart_df) == data and len(mart_df.inputFiles()) > 5


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "charts.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\n1,"a\nb"\n'.encode())
    )
    assert rows(inputs.read_charts(spark, f"{tmp_path}/charts.csv.gz"), "title") == [
        ("a\nb",)
    ]


def test_rejects_file_with_unterminated_quoted_field(spark, tmp_path):
    (tmp_path / "charts.csv").write_text(f'{HEADER}\n1,"a\n2,b\n')
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        inputs.read_charts(spark, f"{tmp_path}/charts.csv")


@pytest.mark.parametrize(
    ("record", "fault"),
    [("soon,DE,1,1", "a bad value for year"), ("2017,DE,1,1,1", "too many")],
)
def test_rejects_mart_with_malformed_record(spark, tmp_path, record, fault):
    (tmp_path / "trends.csv").write_text(
        f"{','.join(MARKET_TRENDS.names)}\n2017,DE,,1\n{record}"
    )
    with pytest.raises(ValueError, match=f"Record 2 .* {fault}"):
        read_mart(spark, f"{tmp_path}/trends.csv", MARKET_TRENDS)


def test_reads_wide_mart_without_codegen_fallback(spark, tmp_path, compiled_code_only):
    schema = struct_of(**{f"n{n}": LONG for n in range(90)})
    data = [tuple(range(90))]
    write_csv(create_local_df(spark, data, schema), f"{tmp_path}/wide")
    assert rows(read_mart(spark, f"{tmp_path}/wide", schema)) == data
    assert rows(read_mart(spark, f"{tmp_path}/wide", schema, ["n7", "n3"])) == [(7, 3)]
