"""Read and write dump files as DataFrames of lines, with the columns `file_name` and `line_text`.

Spark's XML file source loses the rows that follow a truncated one, so dumps are read as plain text and
each line is parsed independently. Text files are splittable, so one huge file still uses the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from threadmill.sources import files

# Maximum input size per micro-batch, which also bounds how much data a skewed key can send to one task.
BYTES_PER_BATCH = 16 << 30

MAX_FILE_BUCKETS = 48

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# `write_lines` stores each file as a partition folder of part files, such as `dump_file=@posts~2F00000.xml/`.
_PARTITION_COLUMN = "dump_file"
_PARTITION_PREFIX = f"{_PARTITION_COLUMN}=@"


def extract_folder(file_name: Column | str = "file_name") -> Column:
    return substring_index(file_name, "/", 1)


def _file_name() -> Column:
    """Return `folder/name` of the input file or, for a part file, of the original file."""
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    partition_name = translate(
        substring_index(extract_folder(path_suffix), _PARTITION_PREFIX, -1), "~", "%"
    )
    plain_name = replace(path_suffix, lit("+"), lit("%2B"))
    return url_decode(
        when(path_suffix.startswith(_PARTITION_PREFIX), partition_name).otherwise(
            plain_name
        )
    ).alias("file_name")


def _as_lines(text_df: DataFrame) -> DataFrame:
    line = col("value")
    trimmed_line = when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)
    return text_df.select(_file_name(), trimmed_line.alias("line_text"))


def require_inputs(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if not files.glob_exists(spark, path):
            raise FileNotFoundError(f"Input folder not found: {path}")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all UTF-8 lines from the given folders, files or glob patterns."""
    require_inputs(spark, *paths)
    return _as_lines(
        spark.read.options(**_READ_OPTIONS).format("text").load(list(paths))
    )


def stream_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from files as they arrive in a folder."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxBytesPerTrigger=bytes_per_batch
    )
    return _as_lines(reader.format("text").load(folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative `path`, `file_name` and `bytes` of every non-empty file under a folder, without reading it.

    A file stored as part files is listed once, with the path of its partition folder.
    """
    require_inputs(spark, files.escape_glob(folder))
    listing = (
        spark.read.option("recursiveFileLookup", "true")
        .format("binaryFile")
        .load(files.escape_glob(folder))
    )
    relative_path = substr("path", lit(len(files.qualify_path(spark, folder)) + 2))
    path = regexp_replace(relative_path, rf"({_PARTITION_PREFIX}[^/]*)/[^/]*\z", "$1")
    return (
        listing.select(path.alias("path"), _file_name(), "length")
        .groupBy("path", "file_name")
        .agg(F.sum("length").alias("bytes"))
    )


def write_lines(lines: DataFrame, folder: str, *partition_by: str) -> str:
    """Write a DataFrame of `file_name`, `line_no` and `line_text` as text files, and return `folder`.

    Each task writes its rows for a file as one part file, so there is no shuffle and no file has to fit in
    one task. Names are escaped to prevent path traversal outside `folder`.
    """
    escaped_name = translate(
        replace(url_encode("file_name"), lit("*"), lit("%2A")), "%", "~"
    )
    partition_columns = [*partition_by, _PARTITION_COLUMN]
    (
        lines.withColumn(_PARTITION_COLUMN, concat(lit("@"), escaped_name))
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )
    return folder


def write_bucketed_lines(lines: DataFrame, folder: str) -> str:
    """Like `write_lines`, but hash files by name into at most `MAX_FILE_BUCKETS` subfolders for cheap listing."""
    return write_lines(
        lines.withColumn("bundle", pmod(xxhash64("file_name"), lit(MAX_FILE_BUCKETS))),
        folder,
        "bundle",
    )
