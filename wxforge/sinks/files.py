"""File exports: the plain and quoted hourly CSV layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxforge.schemas import HOURLY_COLUMNS


def _header_first(header: str):
    def prepend(batches):
        import pyarrow as pa
        first = next(batches, None)
        schema = first.schema if first is not None else pa.schema([("value", pa.string())])
        yield pa.RecordBatch.from_arrays([pa.array([header], type=schema.field(0).type)], schema=schema)
        if first is not None:
            yield first
        yield from batches
    return prepend


def write_lines_with_header(lines: DataFrame, path: str, header: str, mode: str = "append") -> None:
    """Write one text line per row; every output file starts with ``header``.

    Lines are already fully formatted (quoted fields may hold line breaks),
    so they are written as plain text.  Each partition becomes one file, and
    the header is put in front of it by passing the partition's Arrow batches
    through unchanged; no row is touched in Python.
    """
    text = lines.select(lines[lines.columns[0]].alias("value"))
    text.mapInArrow(_header_first(header), "value string").write.mode(mode).text(path)


PLAIN_HEADER = ",".join(HOURLY_COLUMNS)
QUOTED_HEADER = ",".join(f'"{c}"' for c in HOURLY_COLUMNS)


def append_hourly_csv(lines: DataFrame, path: str) -> None:
    """Append plain hourly CSV lines under the fourteen-column header."""
    write_lines_with_header(lines, path, PLAIN_HEADER)


def export_quoted_csv(lines: DataFrame, path: str) -> None:
    """Write bulk-load CSV lines under the quoted header."""
    write_lines_with_header(lines, path, QUOTED_HEADER, mode="overwrite")
