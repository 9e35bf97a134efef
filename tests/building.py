"""Helpers for building small test inputs: DataFrames, data directories and CSV files."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import FHV, GREEN, YELLOW, ZONES, Columns, Service, to_ddl
from farelake.sources.downloads import LINE_COLUMNS
from farelake.sources.tables import REISSUE_COLUMNS, SNAPSHOT_COLUMNS, trip_columns

TABLE_COLUMNS = {
    "trip_file_lines": LINE_COLUMNS,
    "zone_file_lines": {"line_no": "bigint", "line_text": "string"},
    "yellow_trips": trip_columns(YELLOW),
    "green_trips": trip_columns(GREEN),
    "fhv_trips": trip_columns(FHV),
    "yellow_reissues": REISSUE_COLUMNS,
    "taxi_zones": ZONES.columns,
    "zone_snapshots": SNAPSHOT_COLUMNS,
}

HIDDEN_AND_PLAIN_FOLDERS = ("a", "_late", ".old", "a/b/c/d/_deep/e/.deeper")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def table(columns: Columns, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and timestamps may be ISO strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    arrays = {}
    for name, sql_type in columns.items():
        values = (row.get(name) for row in records)
        parse = _PARSERS.get(sql_type, str)
        arrays[name] = pa.array(
            [parse(v) if isinstance(v, str) else v for v in values],
            _ARROW_TYPES[sql_type],
        )
    return pa.table(arrays)


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(table(columns, rows), to_ddl(columns))


def trip(
    service: Service,
    pickup: str | None = None,
    dropoff: str | None = None,
    **overrides: object,
) -> dict:
    """Build a trip record. ``file_month`` defaults to January 2021."""
    return {
        service.pickup: pickup,
        service.dropoff: dropoff,
        "file_month": "2021-01-01",
        **overrides,
    }


def write_parquet(
    path: Path, columns: Columns, rows: Iterable[Mapping | Sequence]
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(columns, rows), path)
    return str(path)


def write_data_folder(
    data_dir: Path, **rows_by_table: Iterable[Mapping | Sequence]
) -> str:
    """Write every input table to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        write_parquet(
            data_dir / f"{name}.parquet", columns, rows_by_table.get(name, ())
        )
    return str(data_dir)


def write_csv(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_data_files(directory: str | Path) -> set[Path]:
    """List Parquet part files recursively. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return set(Path(directory).rglob("part-*.parquet"))
