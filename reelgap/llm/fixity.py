"""Audit two replicas of a WARC collection with Merkle trees, and locate the differences.

Each archive has its own tree. The leaves are the SHA-256 digests of the records, each level-0 node hashes the
records that start in one offset range, and each higher node hashes its children in order. A gzipped archive has
additional branches over its compressed bytes, so its root also covers changes that decompression would hide. The tree
shape depends only on offsets, so trees built at different sites or times are comparable. An audit compares the roots
and descends only into mismatched branches. Archives are streamed, and only digests are shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgap.llm.warc import (
    RECORD,
    STORED_RANGE,
    UNREADABLE,
    gzip_leaves,
    record_leaves,
)
from reelgap.sources.folders import Folder, escape_glob
from reelgap.sources.lines import get_raw_read_options
from reelgap.sources.scratch import materialize, new_scratch_path

ROOT_LEVEL = 3
SIDES = ("primary", "replica")
LEAVES_PER_BATCH = 4096
LEAF_SCHEMA = (
    "path string, file_size long, kind string, offset long, length long, digest binary, record_id string, "
    "target_uri string"
)
# Records must be parsed sequentially, so each archive is read as a single split by a single task.
ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class MerkleTrees(NamedTuple):
    """The Merkle trees of one replica: ``leaves``, ``nodes`` at all levels, and the parameters used to build them."""

    leaves: DataFrame
    nodes: DataFrame
    range_bytes: int
    fan_out: int


def audit_replicas(
    spark: SparkSession, primary: str, replica: str, name_pattern: str | None = None
) -> DataFrame:
    """Hash the archives in two folders and return the ``compare_trees`` findings, plus findings for corrupt files.

    A gzip member that fails to decompress is reported as ``unreadable``, with its file offset and length, once per
    affected side. Corruption copied to both replicas is therefore also reported. Empty folders return no rows.
    """
    trees = [
        build_merkle_trees(hash_archives(spark, folder, name_pattern))
        for folder in (primary, replica)
    ]
    findings = compare_trees(*trees)
    for side, side_trees in zip(SIDES, trees):
        location_cols = [
            col(name).alias(f"{side}_{name}") for name in ("offset", "length")
        ]
        unreadable = side_trees.leaves.where(col("kind") == UNREADABLE)
        unreadable = unreadable.select(
            "archive", col("kind").alias("finding"), *location_cols
        )
        findings = findings.unionByName(unreadable, allowMissingColumns=True)
    return findings


def hash_archives(
    spark: SparkSession, folder: str, name_pattern: str | None = None
) -> DataFrame:
    """Return ``archive, file_size, kind, offset, length, digest, record_id, target_uri`` per leaf under a folder.

    An archive is named by its path relative to the folder, or by the part of that path matching ``name_pattern``;
    name collisions raise ``ValueError``. Leaves of ``kind`` ``record`` cover all content, and bytes outside any record
    form a leaf with no record id. A ``.gz`` file also has ``stored_range`` leaves, and an ``unreadable`` leaf for each
    corrupt member. Files of any size are streamed line by line. An empty file has no leaves.
    """
    root = re.sub(r"^[^/]*:(//[^/]*)?", "", Folder(spark, folder).uri())
    schema = to_arrow_schema(StructType.fromDDL(LEAF_SCHEMA))

    def hash_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        path = unquote(urlsplit(first["path"][0].as_py()).path)
        size = first["file_size"][0].as_py()
        leaves = (gzip_leaves if path.endswith(".gz") else record_leaves)(
            _reassemble_file_bytes(chain([first], batches), size)
        )
        for chunk in batched(leaves, LEAVES_PER_BATCH):
            columns = [
                [path.removeprefix(root).lstrip("/")] * len(chunk),
                [size] * len(chunk),
                *map(list, zip(*chunk)),
            ]
            yield pa.record_batch(columns, schema=schema)

    read_session = spark.newSession()
    for key, value in ONE_TASK_PER_FILE_CONF.items():
        read_session.conf.set(key, value)
    reader = read_session.read.options(
        recursiveFileLookup=True, **get_raw_read_options(".gz")
    )
    # The lower 33 bits of this id are the row number within the partition.
    is_first_line = monotonically_increasing_id() % (1 << 33) == 0
    lines = reader.text(escape_glob(folder), lineSep="\n").select(
        when(is_first_line, col("_metadata.file_path")).alias("path"),
        "_metadata.file_size",
        col("value").cast("binary"),
    )
    leaves_path = new_scratch_path(spark, "leaves")
    lines.mapInArrow(hash_file, LEAF_SCHEMA).write.parquet(leaves_path)

    leaves = spark.read.schema(LEAF_SCHEMA).parquet(leaves_path)
    if name_pattern is None:
        return leaves.withColumnRenamed("path", "archive")
    leaves = leaves.select(
        regexp_extract("path", name_pattern, 0).alias("archive"), "*"
    )
    paths = leaves.groupBy("archive").agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    if collision := paths.where(col("one") != col("other")).first():
        raise ValueError(
            f"{collision.one} and {collision.other} in {folder} would both be named {collision.archive!r}"
        )
    return leaves.drop("path")


def _reassemble_file_bytes(
    batches: Iterable[pa.RecordBatch], file_size: int
) -> Iterator[bytes]:
    """Rebuild a file's bytes from its lines. A trailing LF is inferred from the size; Spark strips a 3-byte BOM."""
    bytes_read, separator = 0, b""
    for batch in batches:
        lines = pa.ListArray.from_arrays(
            [0, batch.num_rows], batch["value"].cast(pa.binary())
        )
        chunk = separator + pc.binary_join(lines, b"\n")[0].as_py()
        bytes_read = bytes_read + len(chunk)
        separator = b"\n"
        yield chunk
    if file_size - bytes_read not in (0, 3):
        yield separator


def build_merkle_trees(
    leaves: DataFrame, range_bytes: int = 128 << 10, fan_out: int = 32
) -> MerkleTrees:
    """Hash leaves into one node per offset range (level 0), then aggregate level by level into one root per archive.

    Nodes over records are numbered from 0 upwards, and nodes over compressed bytes from -1 downwards.
    """
    range_idx = floor(col("offset") / range_bytes)
    leaves = leaves.withColumn(
        "node", when(col("kind") == RECORD, range_idx).otherwise(-1 - range_idx)
    )

    children = sort_array(collect_list(struct("position", "digest")))
    serialized = transform(
        children,
        lambda child: concat_ws(":", child["position"], F.hex(child["digest"])),
    )
    node_digest = unhex(
        sha2(concat_ws(",", col("level").cast("string"), serialized), 256)
    )

    child_nodes = leaves.select(
        "archive", "file_size", "node", col("offset").alias("position"), "digest"
    )
    nodes = None
    for level in range(ROOT_LEVEL + 1):
        keys = ["archive", "file_size", "level", "node"]
        level_nodes = (
            child_nodes.withColumn("level", lit(level))
            .groupBy(*keys)
            .agg(node_digest.alias("digest"))
        )
        parent = (
            floor(col("node") / fan_out)
            if level + 1 < ROOT_LEVEL
            else lit(0).cast("long")
        )
        level_nodes = level_nodes.withColumn("parent", parent)
        nodes = level_nodes if nodes is None else nodes.unionByName(level_nodes)
        child_nodes = level_nodes.select(
            "archive",
            "file_size",
            col("parent").alias("node"),
            col("node").alias("position"),
            "digest",
        )
    return MerkleTrees(leaves, materialize(nodes, "tree-nodes"), range_bytes, fan_out)


def compare_roots(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per archive with its root digest and file size on each side, null where it is missing."""
    primary_roots, replica_roots = (
        trees.nodes.where(col("level") == ROOT_LEVEL).select(
            "archive",
            lower(F.hex("digest")).alias(f"{side}_root"),
            col("file_size").alias(f"{side}_size"),
        )
        for side, trees in (("primary", primary), ("replica", replica))
    )
    return primary_roots.join(replica_roots, "archive", "full")


def find_mismatched_ranges(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Traverse the trees top-down and return the ``archive, node`` of each offset range that differs."""
    if (primary.range_bytes, primary.fan_out) != (replica.range_bytes, replica.fan_out):
        raise ValueError(
            "The trees of both replicas must be built with the same range size and fan-out"
        )
    nodes = primary.nodes.unionByName(replica.nodes)
    is_match = (count("*") == 2) & (F.min("digest") == F.max("digest"))
    mismatches = None
    for level in range(ROOT_LEVEL, -1, -1):
        visited = nodes.where(col("level") == level)
        if mismatches is not None:
            visited = visited.join(
                mismatches.withColumnRenamed("node", "parent"),
                ["archive", "parent"],
                "left_semi",
            )
        mismatches = (
            visited.groupBy("archive", "node")
            .agg(is_match.alias("agree"))
            .where(~col("agree"))
            .drop("agree")
        )
    return mismatches


def compare_trees(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per mismatched record, with its offset, length and digest on each side; empty if all match.

    ``finding`` is ``altered`` (same record id, different bytes), ``moved`` (same bytes, different offset),
    ``missing`` (only in the primary) or ``unexpected`` (only in the replica). Duplicate records are paired in
    offset order. Each range of a gzipped file whose compressed bytes differ is reported as ``raw_altered``, with
    file offsets, whether or not a record also differs. An archive whose leaves all match but whose file sizes
    differ gets a single ``resized`` row.
    """
    ranges = materialize(find_mismatched_ranges(primary, replica), "mismatching-ranges")
    primary_df, replica_df = (
        trees.leaves.join(ranges, ["archive", "node"], "left_semi")
        for trees in (primary, replica)
    )
    primary_df, replica_df = (
        leaves.where(col("kind") != UNREADABLE) for leaves in (primary_df, replica_df)
    )

    is_range = col("kind") == STORED_RANGE
    match_key = when(is_range, col("offset").cast("string")).otherwise(
        coalesce("record_id", F.hex("digest"))
    )
    occurrence = row_number().over(
        Window.partitionBy("archive", "kind", match_key).orderBy("offset", "digest")
    )
    details = struct(
        "record_id",
        "target_uri",
        "offset",
        "length",
        lower(F.hex("digest")).alias("sha256"),
    )
    primary_df, replica_df = [
        side_df.join(
            other_df, ["archive", "node", "offset", "digest"], "left_anti"
        ).select(
            "archive",
            "kind",
            match_key.alias("identity"),
            occurrence.alias("occurrence"),
            details.alias(side),
        )
        for side, side_df, other_df in (
            ("primary", primary_df, replica_df),
            ("replica", replica_df, primary_df),
        )
    ]
    finding = (
        when(is_range, "raw_altered")
        .when(col("replica").isNull(), "missing")
        .when(col("primary").isNull(), "unexpected")
        .when(col("primary.sha256") == col("replica.sha256"), "moved")
        .otherwise("altered")
    )
    findings = primary_df.join(
        replica_df, ["archive", "kind", "identity", "occurrence"], "full"
    ).select(
        "archive",
        finding.alias("finding"),
        *[
            coalesce(f"primary.{name}", f"replica.{name}").alias(name)
            for name in ("record_id", "target_uri")
        ],
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in SIDES
            for name in ("offset", "length", "sha256")
        ],
    )
    resized = compare_roots(primary, replica).where(
        (col("primary_root") == col("replica_root"))
        & (col("primary_size") != col("replica_size"))
    )
    return findings.unionByName(
        resized.select("archive", lit("resized").alias("finding")),
        allowMissingColumns=True,
    )
