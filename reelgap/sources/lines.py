"""Read text files as lines with file names and line numbers, so that each file can be parsed in parallel."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    substring_index,
    url_decode,
)

from reelgap.operators.skew import estimate_input_bytes
from reelgap.sources.scratch import materialize

# Spark cannot split files with these extensions and must read them from the start.
UNSPLITTABLE_EXTENSIONS = (".gz", ".deflate", ".lz4", ".snappy", ".zst")
# Approximate ratio of uncompressed to compressed size for text.
COMPRESSION_RATIO = 5
LINES_PER_CHUNK = 1024


def scan_text(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read each line under ``path`` as ``raw_line``, with a ``serial`` that increases within each file split.

    The line separator is ``line_end`` or, by default, any of LF, CR and CRLF.
    """
    text = decode(col("value").cast("binary"), encoding) if encoding else col("value")
    lines = spark.read.text(path, lineSep=line_end)
    return lines.select(
        monotonically_increasing_id().alias("serial"), text.alias("raw_line")
    )


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the file ``path`` and the ``split`` offset (0 at the start of a file) to the output of ``scan_text``.

    Once these are selected, Spark copies the file path and name into every row, even if no later step uses them.
    """
    metadata_columns = col("_metadata.file_path").alias("path"), col(
        "_metadata.file_block_start"
    ).alias("split")
    return lines.select(*metadata_columns, *lines.columns)


def scan_lines(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read lines with ``scan_text`` and add their file metadata."""
    return with_file_metadata(scan_text(spark, path, encoding, line_end))


def get_raw_read_options(extension: str) -> dict[str, str]:
    """Return reader options that make a single task read each file with this extension, unsplit and undecoded."""
    return {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": extension,
        # Spark's bundled Hadoop client uses a shaded name for the same setting.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
    }


def repartition_compressed_lines(lines: DataFrame) -> DataFrame:
    """Repartition the lines of a few large compressed files, so that each file's read task only decompresses it.

    Lines are distributed in contiguous chunks, which keeps adjacent lines together and is deterministic on task retry.
    Small, numerous or splittable files already give enough parallelism and are not repartitioned.
    """
    spark = lines.sparkSession
    files = lines.inputFiles()
    if not any(file.endswith(UNSPLITTABLE_EXTENSIONS) for file in files):
        return lines
    n_bytes = estimate_input_bytes(lines) * COMPRESSION_RATIO
    sql_conf = spark._jconf
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        n_bytes // max(sql_conf.filesOpenCostInBytes(), 1),
    )
    n_tasks = max(math.ceil(n_bytes / sql_conf.filesMaxPartitionBytes()), min_tasks)
    if n_tasks <= 2 * len(files):
        return lines
    chunk_id = floor(col("serial") / LINES_PER_CHUNK)
    return lines.repartitionById(n_tasks, pmod(chunk_id, lit(n_tasks)).cast("int"))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``serial`` with a 1-based ``line_no``: the position in the split plus the lines in earlier splits."""
    # Split boundaries can differ between scans, so materialize the lines before using them twice.
    lines = materialize(repartition_compressed_lines(lines), "lines", "zstd")
    splits_df = lines.groupBy("path", "split").agg(
        F.max("serial").alias("last_serial"), count("*").alias("n")
    )
    offset = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - col(
        "last_serial"
    )
    # Materialize the offsets so that Spark knows their size and can broadcast them instead of shuffling the lines.
    offsets_df = materialize(
        splits_df.select("path", "split", offset.alias("offset")), "line-offsets"
    )
    numbered_df = lines.join(offsets_df, ["path", "split"]).withColumn(
        "line_no", col("serial") + col("offset")
    )
    return numbered_df.drop("serial", "offset")


def base_name(path: Column) -> Column:
    """Extract the file name from a path reported by Spark, undoing Spark's URL encoding."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    naming: Callable[[Column], Column] = base_name,
    line_end: str | None = None,
) -> DataFrame:
    """Read the files under ``path`` as rows of ``file_name``, ``line_no`` (1-based) and ``raw_line``."""
    lines = add_line_numbers(scan_lines(spark, path, encoding, line_end))
    return lines.select(naming(col("path")).alias("file_name"), "line_no", "raw_line")
