"""CSV files with malformed records: those are kept apart, whole, instead of being filled or cut in silence.

A record is malformed if it hasn't as many fields as its file's header. Line breaks inside quotes don't end a record, so
a file is read by one task; deliver large catalogues as several files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cloakspark.operators.shape import column
from cloakspark.sources.readers import CSV_READ_OPTIONS, SOURCE_COLUMN, schema_groups, tagged

RAW_RECORD = "raw_record"
QUARANTINED = "quarantined"


def read_csv_checked(spark: SparkSession, paths: Iterable[str]) -> list[DataFrame]:
    """Every record of the files, one frame per distinct header.

    ``quarantined`` is true for malformed records; their text is in ``raw_record`` and their fields are NULL. Empty
    text in other records is NULL, too. ``source_file`` holds each record's file.
    """
    found = []
    for schema, files in schema_groups(spark, paths, "csv"):
        with_raw = StructType(list(schema.fields)).add(RAW_RECORD, StringType())
        reader = spark.read.options(**CSV_READ_OPTIONS).options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD)
        rows = tagged(reader.schema(with_raw).csv(files))
        bad = F.col(RAW_RECORD).isNotNull()
        fields = [F.when(~bad & (column(c) != ""), column(c)).alias(c) for c in schema.names]
        raw = F.regexp_replace(RAW_RECORD, r"\r?\n\z", "").alias(RAW_RECORD)
        found.append(rows.select(SOURCE_COLUMN, bad.alias(QUARANTINED), *fields, raw))
    return found


def quarantine_csv(spark: SparkSession, paths: Iterable[str], out_dir: str) -> list[DataFrame]:
    """Write the records of the files as Parquet, malformed ones apart, and read them back: one frame per distinct header.

    Each header's folder below ``out_dir`` holds ``quarantined=false`` with the good records and ``quarantined=true`` with
    the others, from one pass over the files.
    """
    found = []
    for i, rows in enumerate(read_csv_checked(spark, paths)):
        folder = f"{out_dir.rstrip('/')}/{i}"
        rows.write.partitionBy(QUARANTINED).parquet(folder)
        found.append(spark.read.schema(rows.schema).parquet(folder))
    return found
