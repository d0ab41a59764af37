"""Writers for the three export formats.

Per-input-file exports are one distributed write per format: rows carry the name of their output folder in
``output_name`` and the writer partitions by it, so every input file gets its own folder
(``output_name=<name>``) without a job per file and without a shuffle. The folder name is the input path with
each ``/`` replaced by ``_``. Because the partition folder starts with ``output_name=``, a listing of the
parent never hides it, as it would hide a bare name that starts with ``_``.

No writer overwrites: the default save mode makes an existing target an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakspark.sources.formats import SPARK_FORMAT

OUTPUT_NAME = "output_name"

# CSV dialect for writing: quotes only where needed, quotes escaped by doubling, outer spaces kept.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def output_name(path: Column | str) -> Column:
    """Output folder name of an input path: every ``/`` becomes ``_``. Scheme and port of a URI are left out, as
    file systems refuse their colons in names."""
    c = F.col(path) if isinstance(path, str) else path
    # This runs for every row of an export, and most paths have no scheme to search for.
    bare = F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://([^/:]*)(?::\d+)?)?", "$1")
    return F.replace(F.when(c.contains(":"), bare).otherwise(c), F.lit("/"), F.lit("_"))


def _writer(df: DataFrame, fmt: str, mode: str, header: bool):
    writer = df.write.format(SPARK_FORMAT[fmt]).mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS).option("header", str(header).lower())
    return writer


def write_dataset(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Write one dataset in ``fmt`` (``csv``, ``parquet`` or ``avro``); CSV has no header unless asked."""
    _writer(df, fmt, mode, header).save(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """CSV part files, quoting only where needed and keeping outer white space."""
    write_dataset(df, path, "csv", mode=mode, header=header)


def write_per_source(
    df: DataFrame,
    out_dir: str,
    fmt: str,
    source_col: str = "source_file",
    mode: str = "errorifexists",
    header: bool = False,
    cluster: bool = False,
) -> None:
    """Write ``df`` with one output folder per distinct ``source_col`` value, in one job.

    ``source_col`` is replaced by :data:`OUTPUT_NAME`, the partition column. If ``df`` already holds
    :data:`OUTPUT_NAME`, that column is used as is.

    Rows read from the files themselves arrive grouped by file, so each task writes the folders of the files it
    read and nothing is shuffled. Set ``cluster`` when the rows of one file may be spread anywhere in the input
    (a table of rows tagged with their file): the rows are then rebalanced by output name first, so each folder
    is written by one task, or by the few tasks adaptive execution splits a large file into, instead of every
    task writing a small file into every folder whose rows it holds.
    """
    if OUTPUT_NAME not in df.columns:
        df = df.withColumn(OUTPUT_NAME, output_name(source_col)).drop(source_col)
    if cluster:
        df = df.hint("rebalance", OUTPUT_NAME)
    # Many small folders cost time per file, not per byte, so even small shuffles are written by all cores.
    conf, key = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = conf.get(key)
    conf.set(key, "16k")
    try:
        _writer(df, fmt, mode, header).partitionBy(OUTPUT_NAME).save(out_dir)
    finally:
        conf.set(key, before)
