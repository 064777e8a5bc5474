"""The crawler's append-only log: JSONL batches with one envelope per catalogue response.

A batch is a file named ``<kind>-<run>-<number>.jsonl``, with a ``.part`` suffix while it is being written.
A crawl on Spark writes a folder ``<kind>-<run>.jsonl`` instead, in which every file is a finished batch.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    inline,
    json_object_keys,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reelgap.operators.skew import estimate_input_bytes
from reelgap.sources import schemas
from reelgap.sources.folders import Folder, escape_glob
from reelgap.sources.lines import base_name, read_numbered_lines

FETCH, SEARCH = "movie", "find"
OK, NOT_FOUND = 200, 404

FINISHED = ".jsonl"
UNFINISHED = ".jsonl.part"
ARCHIVE = ".parquet"
BATCH_FILE_GLOB = f"*{{{FINISHED},{UNFINISHED}}}"
BATCH_SIZE = 1000
ROW_GROUP_BYTES = 128 * 1024 * 1024


def has_response_log(spark: SparkSession, folder: str) -> bool:
    return any(
        name.endswith((FINISHED, UNFINISHED, ARCHIVE))
        for name in Folder(spark, folder).names()
    )


def read_response_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read a log folder as numbered lines. The result is empty if the folder does not exist yet.

    The folder may contain finished and unfinished batches, Parquet archives of numbered lines, or both.
    LF is the only line separator, and a byte-order mark is skipped. Large batches are read in parallel splits.
    """
    names = Folder(spark, folder).names()
    archived_df = read_archived_log(
        spark,
        *[escape_glob(f"{folder}/{name}") for name in names if name.endswith(ARCHIVE)],
    )
    if not any(name.endswith((FINISHED, UNFINISHED)) for name in names):
        return archived_df
    batches_df = read_numbered_lines(
        spark,
        f"{escape_glob(folder)}/{BATCH_FILE_GLOB}",
        naming=batch_name,
        line_end="\n",
    )
    return archived_df.unionByName(batches_df)


def read_archived_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Read numbered lines from Parquet archives.

    Parsing a line costs far more than shuffling it, so an archive too small to have one row group per core
    is repartitioned first, unless it already has at least one file per core.
    """
    lines = spark.read.schema(schemas.NUMBERED_LINES_SCHEMA).parquet(*paths)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        paths
        and estimate_input_bytes(lines) < cores * ROW_GROUP_BYTES
        and len(lines.inputFiles()) < cores
    )
    return lines.repartition(cores, "file_name", "line_no") if is_small else lines


def batch_name(path: Column) -> Column:
    """Return the batch's file name. For a part file in a run folder, combine both names into the same format."""
    return base_name(
        regexp_replace(path, rf"\Q{FINISHED}\E/(part-[^/]*)\z", f"-$1{FINISHED}")
    )


def parse_records(
    lines: DataFrame, payload_schema: str = schemas.IDENTITY_PAYLOAD_SCHEMA
) -> DataFrame:
    """Parse each line that is a complete JSON object into its position, envelope, ``response`` and ``has_body``.

    ``from_json`` alone would accept the readable part of a truncated line and ignore trailing text. Each line is
    therefore parsed as the middle element of a three-element array, between two sentinels that contain its hash and
    so cannot be forged by it. The few lines that fail this parse fall back to the slower variant parser, which
    distinguishes malformed JSON from a type mismatch. An id, status or count that is not a JSON integer becomes null.
    """
    envelope_fields = [f"{name} string" for name in schemas.ENVELOPE_STRING_FIELDS]
    envelope_fields += [f"{name} variant" for name in schemas.ENVELOPE_NUMERIC_FIELDS]
    items_schema = f"items array<struct<fence bigint, {', '.join(envelope_fields)}, response struct<{payload_schema}>>>"
    sentinel = concat(lit('{"fence":'), xxhash64("raw_line").cast("string"), lit("}"))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), "raw_line", lit(","), sentinel, lit("]}")
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "troubled"}
    fast_parse = from_json(wrapped_json, f"{items_schema}, troubled string", options)
    fallback_parse = try_variant_get(
        try_parse_json("troubled"), "$", f"struct<{items_schema}>"
    )
    parse_result = when(col("troubled").isNull(), struct("items")).otherwise(
        fallback_parse
    )

    # The inline generators stop Catalyst from duplicating the parse in every downstream filter on its fields.
    line_columns = ("file_name", "line_no", "raw_line")
    file_name = col("file_name")
    batches_df = lines.filter(
        file_name.endswith(FINISHED) | file_name.endswith(UNFINISHED)
    )
    parsed_df = batches_df.select(*line_columns, inline(array(fast_parse))).select(
        *line_columns, inline(array(parse_result))
    )
    before, record, after = (get("items", index) for index in range(3))
    has_valid_sentinels = (
        (size("items") == 3)
        & (before["fence"] == xxhash64("raw_line"))
        & (after["fence"] == before["fence"])
    )
    records_df = parsed_df.filter(has_valid_sentinels & record.isNotNull()).withColumn(
        "record", record
    )

    record = col("record")
    string_columns = [
        record[name].alias(name) for name in schemas.ENVELOPE_STRING_FIELDS
    ]
    numeric_columns = [
        when(
            schema_of_variant(record[name]) == "BIGINT",
            record[name].try_cast(data_type),
        ).alias(name)
        for name, data_type in schemas.ENVELOPE_NUMERIC_FIELDS.items()
    ]
    return records_df.select(
        "file_name",
        "line_no",
        *string_columns,
        *numeric_columns,
        "record.response",
        _has_body().alias("has_body"),
    )


def _has_body() -> Column:
    """Check whether the response is a non-empty object. The raw line is reparsed only if no known field is set."""
    response = col("record.response")
    has_known_field = response["id"].isNotNull() | response["movie_results"].isNotNull()
    n_keys = array_size(json_object_keys(get_json_object("raw_line", "$.response")))
    return (
        when(response.isNull(), False)
        .when(has_known_field, True)
        .otherwise(coalesce(n_keys > 0, lit(False)))
    )


def log_position() -> Column:
    """Return the log's sort key: finished batches before unfinished ones, then by file name and line number."""
    return struct(
        col("file_name").endswith(UNFINISHED).alias("unfinished"),
        "file_name",
        "line_no",
    )


def append_response_log(
    responses_df: DataFrame, folder: str, kind: str, batch_size: int = BATCH_SIZE
) -> None:
    """Append envelopes, whose ``response`` is a JSON string, as a new run of batches. Existing batches are unchanged."""
    run_id = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    envelopes_df = responses_df.withColumn("response", try_parse_json("response"))
    lines = envelopes_df.select(
        to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
    lines.write.option("maxRecordsPerFile", batch_size).text(
        f"{folder}/{kind}-{run_id}{FINISHED}"
    )
