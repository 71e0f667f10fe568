"""Test data builders and result comparison helpers. All names and IDs are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chartlens.queries import sql
from chartlens.runtime.scratch import create_local_df, scratch_path
from chartlens.sources import schemas

INPUT_SCHEMAS = {
    "chart_entries": schemas.CHART_ENTRIES,
    "track_database": schemas.TRACK_DATABASE,
    "track_features": schemas.TRACK_FEATURES,
    "feed_responses": schemas.FEED_RESPONSES,
    "csv_uploads": schemas.CSV_UPLOADS,
    "genre_rules": schemas.GENRE_RULES,
    "genre_rule_drafts": schemas.GENRE_RULES,
    "genre_keywords": schemas.GENRE_KEYWORDS,
    "market_codes": schemas.MARKET_CODES,
}
FIRST_POLL = datetime(2025, 3, 3, tzinfo=UTC)


def link(track_id: str | None) -> str:
    return "https://tunes.example/" + (f"track/{track_id}" if track_id else "album/1")


def make_chart_entry(
    row_id, track_id="a", day="2017-01-01", region="Germany", streams="100", **overrides
) -> dict:
    return {
        "row_id": row_id,
        "url": link(track_id),
        "chart_date": day,
        "region": region,
        "streams": streams,
        "chart_rank": "1",
        "delivered_at": datetime(2017, 1, 2, tzinfo=UTC),
        **overrides,
    }


def catalog_payload(*names: str, popularity: int = 50) -> str:
    items = [
        {"name": n, "popularity": popularity, "artists": [{"name": "X"}]} for n in names
    ]
    return json.dumps({"tracks": {"items": items}})


def listener_payload(*names: str) -> str:
    entries = [{"name": name, "artist": "X", "playcount": "1"} for name in names]
    return json.dumps({"tracks": {"track": entries}})


def make_response(
    response_id, feed, payload, minute=0.0, market="DE", requested=10, status=200
) -> dict:
    fetched_at = FIRST_POLL + timedelta(minutes=minute)
    values = (
        response_id,
        fetched_at,
        fetched_at,
        feed,
        market,
        requested,
        status,
        payload,
    )
    return dict(zip(schemas.FEED_RESPONSES.names, values))


def make_arrow_table(records, schema) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(output_dir: Path, **tables) -> str:
    """Write all input tables as Parquet files. Omitted tables are written with no rows."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def evaluate(spark, expression: Column, values, data_type: str = "string") -> list:
    """Evaluate an expression for each input value, supplied as column ``x``."""
    input_df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in input_df.select(expression).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    assert not [
        name for name in float_columns if True in actual[name].is_nan().to_pylist()
    ]

    sort_keys = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    actual_pdf, expected_pdf = (
        table.cast(actual.schema)
        .sort_by([(name, "ascending") for name in sort_keys])
        .to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, rtol=1e-9, atol=1e-9)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Instrument the DataFrame so that each scan adds its row count to ``rows_read``."""

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return df.where(F.udf(count_row, "boolean").asNondeterministic()())


def list_scratch_files(spark) -> set[Path]:
    return set(
        Path(scratch_path(spark, "any").removeprefix("file:")).parent.rglob("*.parquet")
    )
