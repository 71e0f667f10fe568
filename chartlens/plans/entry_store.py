"""Persistent table of deduplicated chart entries, merged incrementally from deliveries and uploads."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.dates import LATE_THRESHOLD_DAYS, date_in, utc_day
from chartlens.operators.cleaning import parse_lines
from chartlens.runtime.scratch import (
    collect_bounded,
    create_local_df,
    materialize,
    release,
    temporary_table,
)
from chartlens.settings import DEFAULTS, Settings
from chartlens.sources.publishing import Commit, OutputFolder
from chartlens.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, struct_of
from chartlens.sources.uploads import parse_chart_records

SCHEMA = struct_of(
    track_id=TEXT,
    chart_date=DATE,
    market=TEXT,
    year=INT,
    row_id=LONG,
    file_id=LONG,
    record_no=LONG,
    chart_rank=DOUBLE,
    streams=DOUBLE,
    kept_delivery=INT,
    first_delivery=INT,
    lines=LONG,
    late_lines=LONG,
    upload_records=LONG,
)
PART_SCHEMAS = {
    "entries": SCHEMA,
    "files": struct_of(file_id=LONG),
    "malformed": struct_of(file_id=LONG, record_no=LONG, raw_record=TEXT),
}
FIRST_LINE_COLUMNS = (
    "row_id",
    "file_id",
    "record_no",
    "chart_rank",
    "streams",
    "kept_delivery",
)
COUNT_COLUMNS = ("lines", "late_lines", "upload_records")


class ChangeId(NamedTuple):
    """Idempotency key of an update, used to detect replays."""

    source: str
    sequence: int = 0


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, preferring chart lines (null ``file_id``) over uploaded records."""
    precedence = F.struct("file_id", "record_no", "row_id")
    return entries.groupBy("chart_date", "market", "track_id", "year").agg(
        *[F.min_by(name, precedence).alias(name) for name in FIRST_LINE_COLUMNS],
        F.min("first_delivery").alias("first_delivery"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS],
    )


class EntryStore:
    """Merge-on-read table with one row per track, date and market.

    The contents match ``first_entries`` applied to all lines merged so far, regardless of arrival
    order, plus the number of source lines for each entry.

    Each merge appends a new part, and parts are combined at read time. An older part is compacted
    only once the newer parts together reach half its size. This keeps the part count low and makes
    the merge cost scale with the delivery size rather than the table size.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.settings = settings
        self.folder = OutputFolder(spark, path)

    def entries(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the stored entries, including those with a null track id, which medians need."""
        commit = self.folder.latest()
        df = self._read(commit, "entries", commit.parts)
        df = df if days is None else df.filter(date_in("chart_date", days))
        return (_merge_entries(df) if len(commit.notes.get("rows", {})) > 1 else df)[
            SCHEMA.names
        ]

    def identified(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the stored entries with a non-null track id."""
        return self.entries(days).filter(F.isnotnull("track_id"))

    def applied(self) -> dict[str, int]:
        """Return the latest sequence number merged from each source of chart lines."""
        return self.folder.latest().notes.get("applied", {})

    def merged_files(self) -> DataFrame:
        """Return the ``file_id`` of every merged upload."""
        commit = self.folder.latest()
        return self._read(commit, "files", commit.parts)

    def malformed_records(self) -> DataFrame:
        """Return the records from merged uploads that had more fields than their header."""
        commit = self.folder.latest()
        return self._read(commit, "malformed", commit.parts)

    def merge(
        self, lines: DataFrame, delivery: int, change_id: ChangeId | None = None
    ) -> list[date]:
        """Idempotently merge the raw lines of one delivery and return their chart dates."""
        parsed = self._delivered(lines.withColumn("delivery", F.lit(delivery)))
        with temporary_table(self.spark, parsed) as incoming:
            daily_counts = dict(
                collect_bounded(incoming.groupBy("chart_date").count(), "days")
            )
            self._apply(
                incoming,
                sum(daily_counts.values()),
                change_id or _delivery_change_id(delivery),
            )
        return sorted(daily_counts)

    def merge_deliveries(self, lines: DataFrame) -> None:
        """Merge raw lines in batches by the integer ``delivery`` column, oldest first."""
        sorted_entries = self._delivered(lines).sortWithinPartitions("kept_delivery")
        with temporary_table(self.spark, sorted_entries) as incoming:
            delivery_counts = collect_bounded(
                incoming.groupBy("kept_delivery").count(), "deliveries"
            )
            for delivery, row_count in sorted(delivery_counts):
                batch = incoming.filter(F.col("kept_delivery") == delivery)
                self._apply(batch, row_count, _delivery_change_id(delivery))

    def merge_uploads(self, uploads: DataFrame) -> None:
        """Merge newly uploaded chart files. Uploaded records never overwrite delivered lines."""
        new_files = uploads.filter(F.col("kind") == "charts").join(
            self.merged_files(), "file_id", "left_anti"
        )
        if new_files.isEmpty():
            return
        records = materialize(parse_chart_records(new_files), "records")
        new_entries = self._as_entries(
            records.filter(~F.col("malformed")), upload_records=F.lit(1)
        )
        self._append(
            new_entries,
            records.count(),
            {},
            files=new_files,
            malformed=records.filter("malformed"),
        )
        release(records)

    def _read(
        self, commit: Commit, kind: str, part_names: Collection[str]
    ) -> DataFrame:
        paths = [
            f"{self.folder.path}/{commit.parts[n]}"
            for n in part_names
            if n.startswith(kind)
        ]
        if not paths:
            return create_local_df(self.spark, [], PART_SCHEMAS[kind])
        return self.spark.read.schema(PART_SCHEMAS[kind]).parquet(*paths)

    def _as_entries(self, raw_lines: DataFrame, **audit_columns: Column) -> DataFrame:
        parsed = parse_lines(raw_lines, self.settings).withColumns(audit_columns)
        missing_columns = {
            name: F.lit(None) for name in SCHEMA.names if name not in parsed.columns
        }
        return parsed.withColumns(missing_columns).select(
            *[F.col(f.name).cast(f.dataType) for f in SCHEMA]
        )

    def _delivered(self, lines: DataFrame) -> DataFrame:
        return self._as_entries(
            lines,
            kept_delivery=F.col("delivery"),
            first_delivery=F.col("delivery"),
            lines=F.lit(1),
            late_lines=F.datediff(utc_day("delivered_at"), "chart_date")
            > LATE_THRESHOLD_DAYS,
        )

    def _apply(self, incoming: DataFrame, row_count: int, change_id: ChangeId) -> None:
        if self.applied().get(change_id.source, -1) < change_id.sequence:
            self._append(incoming, row_count, dict([change_id]))

    def _append(
        self,
        incoming: DataFrame,
        row_count: int,
        applied_sequences: dict[str, int],
        **audit_tables: DataFrame,
    ) -> None:
        """Commit up to ``row_count`` new entries as a part, with sequence numbers and audit tables."""
        base_commit = self.folder.latest()
        part_sizes = dict(base_commit.notes.get("rows", {}))
        compacted_parts = set()
        for name in reversed(list(part_sizes)):
            if part_sizes[name] <= 2 * row_count:
                compacted_parts.add(name)
                row_count += part_sizes.pop(name)
        entries = _merge_entries(
            incoming.unionByName(self._read(base_commit, "entries", compacted_parts))
        )

        version_path = self.folder.new_version(base_commit)
        commit_number = base_commit.number + 1
        # Sort by date so that date-filtered reads can skip irrelevant data.
        for kind, part in {
            "entries": entries.sortWithinPartitions("chart_date"),
            **audit_tables,
        }.items():
            part[PART_SCHEMAS[kind].names].write.parquet(
                f"{version_path}/{kind}-{commit_number}"
            )
        written_entries = self.spark.read.schema(SCHEMA).parquet(
            f"{version_path}/entries-{commit_number}"
        )
        metadata = {
            "rows": part_sizes | {f"entries-{commit_number}": written_entries.count()},
            "applied": base_commit.notes.get("applied", {}) | applied_sequences,
        }
        self.folder.commit(
            base_commit,
            version_path,
            keep=base_commit.parts.keys() - compacted_parts,
            notes=metadata,
        )


def _delivery_change_id(delivery: int) -> ChangeId:
    return ChangeId(f"delivery {delivery}")
