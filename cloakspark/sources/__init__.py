"""Readers, writers and directory listings for the three input formats (CSV, Parquet, Avro) and JSON lines."""

from cloakspark.sources.formats import AVRO, FORMAT_BY_SUFFIX, format_of_path
from cloakspark.sources.writers import (
    output_name,
    write_csv,
    write_dataset,
    write_per_source,
)

__all__ = [
    "AVRO",
    "FORMAT_BY_SUFFIX",
    "format_of_path",
    "output_name",
    "write_csv",
    "write_dataset",
    "write_per_source",
]
