"""Readers: Parquet tables with explicit schemas, delimited and JSON files, text lines, JDBC."""

from kestrel.sources.files import (
    from_columns,
    from_pandas,
    from_rows,
    read_csv,
    read_json,
    read_points,
    read_text,
    write_json_lines,
)
from kestrel.sources.jdbc import read_jdbc
from kestrel.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "from_columns",
    "from_pandas",
    "from_rows",
    "read_csv",
    "read_jdbc",
    "read_json",
    "read_points",
    "read_table",
    "read_text",
    "write_json_lines",
]
