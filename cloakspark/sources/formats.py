"""File formats and how a path's suffix selects one."""

from __future__ import annotations

# The Avro source ships inside spark-sql, but its short name "avro" is only registered when the external
# spark-avro module is on the class path. The provider class name works in both cases.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Case-sensitive suffixes of the readable formats: '.CSV' and '.csv.gz' are not readable.
FORMAT_BY_SUFFIX = {".csv": "csv", ".parquet": "parquet", ".avro": "avro"}

SPARK_FORMAT = {"csv": "csv", "parquet": "parquet", "avro": AVRO}


def format_of_path(path: str) -> str | None:
    """The format a path's case-sensitive suffix names, or None."""
    for suffix, fmt in FORMAT_BY_SUFFIX.items():
        if path.endswith(suffix):
            return fmt
    return None
