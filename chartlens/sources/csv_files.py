"""Parallel reader for CSV files with headers that behaves the same at any file size.

Spark's built-in reader can either split a file or allow line breaks in quoted fields, but not both.
This reader splits files at any line ending. The first pass tracks the quote state of each split to
determine whether the next one starts inside a quoted field. The second pass assembles lines into
records, shuffling only the few records that cross a split boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.csv_fields import ends_in_quotes, parse_fields
from chartlens.primitives.ranking import with_row_number_from_chunks
from chartlens.runtime import files
from chartlens.runtime.concurrency import with_fixed_splits
from chartlens.runtime.scratch import collect_bounded, materialize
from chartlens.sources import csv_lines
from chartlens.sources.csv_lines import FRAGMENT_SCHEMA, SplitContext, assemble_records

# Pickle the record assembly module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_lines)

MALFORMED_SCHEMA = "record_no long, raw_record string"
# Limits the split metadata that is collected and broadcast. Allows about 250 TB at 128 MB a split.
MAX_SPLITS = 2_000_000


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a CSV file, a CSV glob pattern or a directory of CSV files."""
    return ".csv" in path.rpartition("/")[2].lower() or files.exists(
        spark, f"{path}/*.csv*"
    )


def write_csv(frame: DataFrame, path: str, **options: str | int) -> None:
    """Write UTF-8 CSV with a header, preserving text as is. ``options`` are passed to the writer."""
    frame.write.options(**options).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _summarize_splits(lines: DataFrame) -> list[Row]:
    """Return one row per file with its ``header`` and the quote state transitions of its ``splits``.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. A split is
    therefore summarized by the state after its last reset (``sets``) and by whether the remaining
    lines toggle that state (``flips``).
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    position = F.col("place")
    last_reset_position = F.coalesce("setting.place", F.lit(-1))
    toggles_state = (
        F.size(
            F.filter(
                "flipping",
                lambda toggle_position: toggle_position > last_reset_position,
            )
        )
        % 2
        == 1
    )
    split_summary = F.struct(
        "start",
        "split_key",
        F.col("setting.opens").alias("sets"),
        toggles_state.alias("flips"),
        "can_close",
        F.isnotnull("first_line").alias("has_text"),
    )
    header = F.min_by("first_line", F.when(F.isnotnull("first_line"), F.col("start")))
    file_summaries = (
        lines.withColumn("place", F.monotonically_increasing_id())
        .groupBy("split_key", "file", "start")
        .agg(
            F.max(F.when(opens == stays_open, F.struct(position, opens))).alias(
                "setting"
            ),
            F.collect_list(F.when(opens & ~stays_open, position)).alias("flipping"),
            F.bool_or(~stays_open).alias("can_close"),
            F.min_by("line", F.when(~F.col("line").isin("", "\r"), position)).alias(
                "first_line"
            ),
        )
        .select("file", "start", "first_line", split_summary.alias("split"))
        .groupBy("file")
        .agg(
            header.alias("header"),
            F.sort_array(F.collect_list("split")).alias("splits"),
        )
        .withColumn(
            "header_is_cut", ends_in_quotes(F.col("header"), starts_in_quotes=False)
        )
        .withColumn("header", F.regexp_replace("header", r"\r\z", ""))
        .withColumn("header", parse_fields(F.col("header")))
    )
    return sorted(
        collect_bounded(file_summaries, "files", MAX_SPLITS),
        key=lambda summary: summary.file,
    )


def add_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no`` to the full output of ``CsvFiles.read``, ordered by file name and line."""
    return with_row_number_from_chunks(records, [], "origin", "serial", "record_no")


class CsvFiles:
    """CSV files with a common ``header``. Handles any line endings, BOMs and blank lines.

    Raises ``ValueError`` if headers differ, or if a header or a file ends inside a quoted field.
    """

    def __init__(self, spark: SparkSession, path: str):
        text_df = spark.read.text(path, lineSep="\n")
        lines_with_metadata = text_df.select(
            "value", "_metadata.file_path", "_metadata.file_block_start"
        )
        lines = with_fixed_splits(lines_with_metadata.toDF("line", "file", "start"))
        if lines.rdd.getNumPartitions() > MAX_SPLITS:
            raise ValueError(
                f"{path} has too many splits; raise spark.sql.files.maxPartitionBytes"
            )
        self._lines = lines.withColumns(
            {
                "split_key": F.xxhash64("file", "start"),
                "opens": ends_in_quotes(F.col("line"), starts_in_quotes=False),
                "stays_open": ends_in_quotes(F.col("line"), starts_in_quotes=True),
            }
        )
        self.header: list[str | None] = []
        self._splits: dict[int, tuple] = {}
        for file_summary in _summarize_splits(self._lines):
            self._add_file(file_summary)

    def _add_file(self, file_summary: Row) -> None:
        self.header = self.header or file_summary.header or []
        if file_summary.header not in (None, self.header):
            raise ValueError(
                f"{file_summary.file} does not have the header of the other files"
            )
        origin_split, header_pending = None, True
        for split in file_summary.splits:
            split_number = len(self._splits)
            starts_quoted = origin_split is not None
            self._splits[split.split_key] = tuple(
                SplitContext(split_number, origin_split, header_pending)
            )
            header_pending &= not split.has_text
            ends_quoted = (
                starts_quoted if split.sets is None else split.sets
            ) != split.flips
            if not ends_quoted:
                origin_split = None
            elif split.can_close or not starts_quoted:
                origin_split = split_number
        if origin_split is not None or file_summary.header_is_cut:
            raise ValueError(
                f"{file_summary.file}, or its header, ends inside a quoted field"
            )

    def read(
        self,
        build_columns: Callable[[list[Column]], Mapping[str, Column]],
        condition: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Parse the files once into a scratch table with one row per record.

        ``build_columns`` maps the raw fields to output columns; each may reference earlier ones.
        Records whose output does not satisfy ``condition`` are stored as rows of nulls, as are
        records with too many fields. Only the latter have a non-null ``raw_record``.
        """
        broadcast_splits = self._lines.sparkSession.sparkContext.broadcast(self._splits)
        fragments = self._lines.drop("file", "start").mapInArrow(
            lambda batches: assemble_records(batches, broadcast_splits.value),
            FRAGMENT_SCHEMA,
        )
        num_fields = len(self.header)
        is_well_formed = F.col("fits")
        output_columns = build_columns(
            [F.get("fields", index) for index in range(num_fields)]
        )
        masked_columns = {
            name: F.when(condition, F.col(name))
            for name in output_columns
            if condition is not None
        }

        def parse_and_materialize(raw_df: DataFrame) -> DataFrame:
            # Unquote in a separate step so that referencing a field twice does not repeat the work.
            typed_df = (
                raw_df.withColumn("fields", parse_fields(F.col("text")))
                .withColumn("fits", F.col("whole") & (F.size("fields") <= num_fields))
                .withColumn("fields", F.when(is_well_formed, F.col("fields")))
                .withColumn("text", F.when(~is_well_formed, F.col("text")))
                .select(
                    "*",
                    *(column.alias(name) for name, column in output_columns.items()),
                )
            )
            return materialize(
                typed_df.withColumns(masked_columns).drop("fields", "fits"),
                "csv",
                partition_by,
            )

        parsed_df = parse_and_materialize(fragments)
        ordered_texts = F.sort_array(F.collect_list(F.struct("split", "text")))["text"]
        reassembled_df = (
            parsed_df.filter(~F.col("whole"))
            .groupBy("origin")
            .agg(
                F.max("serial").alias("serial"),
                F.array_join(ordered_texts, "\n").alias("text"),
            )
            .withColumn("whole", F.lit(True))
        )
        records = parsed_df.filter("whole").drop("split")
        if any(
            SplitContext(*split).continues is not None
            for split in self._splits.values()
        ):
            records = records.unionByName(parse_and_materialize(reassembled_df))
        return records.select(
            "origin", "serial", F.col("text").alias("raw_record"), *output_columns
        )
