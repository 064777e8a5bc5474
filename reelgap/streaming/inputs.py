"""Read the log folder of a running crawl as a stream of numbered lines."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, xxhash64

from reelgap.sources.folders import Folder, escape_glob
from reelgap.sources.lake import CommitLog
from reelgap.sources.lines import get_raw_read_options
from reelgap.sources.lookup_log import FINISHED, UNFINISHED, batch_name


def read_log_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    abandoned_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Stream the numbered lines of a running crawl's batches, splitting lines as ``read_response_log`` does.

    Files are read line by line, so a batch may be of any size.

    A stream reads each file only once, so a batch is ingested only after it stops growing: when it is finished,
    or when it has been unmodified for ``abandoned_after`` at stream startup. If an abandoned batch is finished later,
    its lines are deduplicated so that only new ones are emitted. Only abandoned batches need state, and their names
    are stored in the ``checkpoint`` folder of the consuming query. All other batches bypass deduplication.
    """
    log_folder = Folder(spark, folder)
    idle_cutoff = datetime.now(UTC) - abandoned_after
    abandoned = [
        name
        for name in log_folder.names()
        if name.endswith(UNFINISHED)
        and (log_folder / name).modified_at() <= idle_cutoff
    ]
    # A restarted query must have the same sources, so keep the second source even if it matches no files.
    abandoned_glob = ",".join(map(escape_glob, abandoned or [UNFINISHED]))
    lines = _stream_lines(
        spark, f"{escape_glob(folder)}/*{FINISHED}", FINISHED
    ).unionByName(
        _stream_lines(spark, f"{escape_glob(folder)}/{{{abandoned_glob}}}", UNFINISHED)
    )

    batch_key = regexp_replace("file_name", rf"\Q{FINISHED}\E\z", UNFINISHED)
    needs_dedup = batch_key.isin(
        _record_abandoned_batches(Folder(spark, checkpoint), abandoned)
    )
    keyed_df = lines.filter(needs_dedup).withColumns(
        {"batch": batch_key, "hash": xxhash64("raw_line")}
    )
    deduplicated_df = keyed_df.dropDuplicates(["batch", "line_no", "hash"]).drop(
        "batch", "hash"
    )
    return lines.filter(~needs_dedup).unionByName(deduplicated_df)


def _record_abandoned_batches(checkpoint: Folder, abandoned: list[str]) -> list[str]:
    """Persist the names of the currently abandoned batches and return them along with those from earlier runs."""
    commit_log = CommitLog(checkpoint / "abandoned-batches")
    latest = commit_log.latest()
    previous_names = latest["names"] if latest else []
    names = sorted({*previous_names, *abandoned})
    if names != previous_names:
        commit_log.add({"names": names}, after=latest)
    return names


def _stream_lines(spark: SparkSession, pattern: str, extension: str) -> DataFrame:
    """Stream the numbered lines of the files matching a glob pattern. Each file is read in order by a single task."""
    # By default Spark ignores files over a week older than the newest one, which could exclude abandoned batches.
    reader = spark.readStream.options(
        maxFileAge="36500d", **get_raw_read_options(extension)
    )
    lines = reader.text(pattern, lineSep="\n").select(
        "_metadata.file_path", col("value").cast("binary")
    )
    numbered_df = lines.mapInArrow(
        _number_streamed_lines, "file_path string, value binary, line_no bigint"
    )
    return numbered_df.select(
        batch_name(col("file_path")).alias("file_name"),
        "line_no",
        col("value").cast("string").alias("raw_line"),
    )


def _number_streamed_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add per-file line numbers with a running count, since streaming supports neither row ids nor window functions."""
    current_path, n_seen = None, 0
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        start = 0
        line_numbers = np.empty(batch.num_rows, np.int64)
        for path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
        ):
            offset = n_seen if path == current_path else 0
            line_numbers[start:end] = offset + np.arange(1, end - start + 1)
            current_path = path
            n_seen = offset + end - start
            start = end
        yield batch.append_column("line_no", pa.array(line_numbers))
