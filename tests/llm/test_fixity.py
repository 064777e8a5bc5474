"""Tests for Merkle tree audits of WARC replicas, using synthetic archives and injected corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from reelgap.llm import warc
from reelgap.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    compare_roots,
    hash_archives,
    find_mismatched_ranges,
)
from tests.support import assert_rows, collect_sorted_rows


def record(number, body=None):
    body = random.Random(number).randbytes(200) if body is None else body
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def corrupt_byte(data, offset=-20):
    corrupted = bytearray(data)
    corrupted[offset] ^= 1
    return bytes(corrupted)


def write(directory, archives):
    directory.mkdir()
    for name, records in archives.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(b"".join(records))
    return str(directory)


def test_offsets_and_digests_are_exact_across_splits_and_gzip_members(
    spark, tmp_path, tiny_splits
):
    records = [
        *map(record, range(8)),
        record(8, b""),
        record(9, b"\r\n\r\n\xff\x00" * 100),
    ]
    archives = {
        "a.warc": records,
        "b.warc.gz": map(gzip.compress, records),
        "empty.warc": [],
    }
    offsets = list(accumulate(map(len, records), initial=0))
    result_df = hash_archives(spark, write(tmp_path / "replica", archives)).filter(
        "kind = 'record'"
    )
    assert_rows(
        result_df.select("archive", "record_id", "offset", "length", "digest"),
        [
            (
                name,
                f"<{number}>",
                offsets[number],
                len(data),
                hashlib.sha256(data).digest(),
            )
            for name in ("a.warc", "b.warc.gz")
            for number, data in enumerate(records)
        ],
    )


def test_root_matches_reference_tree_and_mismatch_is_narrowed_to_one_range(
    spark, tmp_path
):
    records = [record(number) for number in range(100, 160)]
    record_size = len(records[0])
    corrupted_records = [
        corrupt_byte(data) if number == 41 else data
        for number, data in enumerate(records)
    ]
    primary, replica = (
        build_merkle_trees(
            hash_archives(spark, write(tmp_path / name, {"a.warc": contents})),
            range_bytes=2 * record_size,
            fan_out=3,
        )
        for name, contents in (("primary", records), ("replica", corrupted_records))
    )

    nodes = {
        number * record_size: hashlib.sha256(data)
        for number, data in enumerate(records)
    }
    for level, width in enumerate([2 * record_size, 3, 3, 1000]):
        parts_by_parent = {}
        for position, digest in nodes.items():
            parts_by_parent.setdefault(position // width, [str(level)]).append(
                f"{position}:{digest.hexdigest().upper()}"
            )
        nodes = {
            position: hashlib.sha256(",".join(parts).encode())
            for position, parts in parts_by_parent.items()
        }

    roots = compare_roots(primary, replica).first()
    assert roots.primary_root == nodes[0].hexdigest() != roots.replica_root
    assert collect_sorted_rows(find_mismatched_ranges(primary, replica)) == [
        ("a.warc", 20)
    ]
    assert collect_sorted_rows(find_mismatched_ranges(primary, primary)) == []
    with pytest.raises(ValueError, match="same range size"):
        find_mismatched_ranges(primary, replica._replace(fan_out=4))


def test_audit_locates_each_corruption_type(spark, tmp_path):
    a, b, c = map(record, (1, 2, 3))
    large_record = record(4, b"x" * 3_000_000)
    pairs = {
        "intact": ([a, a, large_record, b], [a, a, large_record, b]),
        "bit_rot": ([a, large_record, c], [a, corrupt_byte(large_record), c]),
        "bad_length": ([a, b, c], [a, b.replace(b"Length: 200", b"Length: 900"), c]),
        "lost_record": ([a, b, c], [a, c]),
        "lost_repeat": ([a, a], [a]),
        "truncated": ([a, b, c], [a, b[:150]]),
        "appended": ([a], [a, b]),
        "swapped": ([a, b], [b, a]),
        "junk_in_front": ([a], [b"junk", a]),
        "byte_order_mark": ([a], [b"\xef\xbb\xbf", a]),
        "emptied": ([a], []),
        "broken.gz": ([gzip.compress(a)], [b"no gzip at all"]),
    }
    replica_dirs = [
        write(tmp_path / str(side), {name: pair[side] for name, pair in pairs.items()})
        for side in (0, 1)
    ]
    assert_rows(
        audit_replicas(spark, *replica_dirs).select("archive", "finding", "record_id"),
        [
            ("bit_rot", "altered", "<4>"),
            ("bad_length", "altered", "<2>"),
            ("lost_record", "missing", "<2>"),
            ("lost_record", "moved", "<3>"),
            ("lost_repeat", "missing", "<1>"),
            ("truncated", "altered", "<2>"),
            ("truncated", "missing", "<3>"),
            ("appended", "unexpected", "<2>"),
            ("swapped", "moved", "<1>"),
            ("swapped", "moved", "<2>"),
            ("junk_in_front", "unexpected", None),
            ("junk_in_front", "moved", "<1>"),
            ("byte_order_mark", "resized", None),
            ("emptied", "missing", "<1>"),
            ("broken.gz", "missing", "<1>"),
            ("broken.gz", "unreadable", None),
            ("broken.gz", "raw_altered", None),
        ],
    )


def test_corruption_in_both_replicas_is_reported_without_masking_later_differences(
    spark, tmp_path
):
    a, b, c = (gzip.compress(record(number)) for number in range(3))
    d = gzip.compress(record(3, random.Random(3).randbytes(200_000)))
    pairs = {
        "same.gz": ([a, b, corrupt_byte(c, 0), d],) * 2,
        "differs.gz": (
            [a, b, corrupt_byte(c, 0), d],
            [a, b, corrupt_byte(c, 0), corrupt_byte(d)],
        ),
        "cut.gz": ([a, b[:100]],) * 2,
        "headless.gz": ([corrupt_byte(a, 0), b],) * 2,
        "sound.gz": ([a, b],) * 2,
        "blank.gz": ([gzip.compress(b"")],) * 2,
    }
    replica_dirs = [
        write(tmp_path / str(side), {name: pair[side] for name, pair in pairs.items()})
        for side in (0, 1)
    ]
    findings = audit_replicas(spark, *replica_dirs).collect()
    unreadable = [
        (name, "unreadable")
        for name in ("same.gz", "differs.gz", "cut.gz", "headless.gz")
    ]
    later_findings = [
        ("differs.gz", finding) for finding in ("raw_altered", "altered", "unreadable")
    ]
    assert sorted(row[:2] for row in findings) == sorted(
        [*unreadable * 2, *later_findings]
    )
    (altered,) = (row for row in findings if row.finding == "raw_altered")
    assert (altered.replica_offset, altered.replica_length) == (
        128 << 10,
        len(a + b + c + d) - (128 << 10),
    )


def test_corruption_in_realistic_archives_is_attributed_to_the_affected_record(
    spark, tmp_path
):
    members = [
        gzip.compress(record(number, b"page %d " % number * 50)) for number in range(20)
    ]
    outer_record = record(
        7,
        b"An archive starts like this:\r\n\r\n"
        + record(8)
        + b"and so it goes on to its end.",
    )
    pairs = {
        "timestamp.gz": (members, [corrupt_byte(members[0], 5), *members[1:]]),
        "checksum.gz": (
            members,
            [*members[:2], corrupt_byte(members[2], -6), *members[3:]],
        ),
        "third.gz": (
            members,
            [*members[:2], corrupt_byte(members[2], 0), *members[3:]],
        ),
        "quoting": ([outer_record, record(9)], [corrupt_byte(outer_record), record(9)]),
        "bad_mark": ([record(1), record(2)], [record(1), corrupt_byte(record(2), 0)]),
        "site 1/x+y.warc": ([record(1)],) * 2,
        "site 2/x+y.warc": ([record(2)], [corrupt_byte(record(2))]),
    }
    replica_dirs = [
        write(
            tmp_path / f"[{side}] %", {name: pair[side] for name, pair in pairs.items()}
        )
        for side in (0, 1)
    ]
    findings = audit_replicas(spark, *replica_dirs).collect()
    assert sorted(row[:3] for row in findings) == [
        ("bad_mark", "altered", "<2>"),
        ("checksum.gz", "raw_altered", None),
        ("checksum.gz", "unreadable", None),
        ("quoting", "altered", "<7>"),
        ("site 2/x+y.warc", "altered", "<2>"),
        ("third.gz", "missing", "<2>"),
        ("third.gz", "raw_altered", None),
        ("third.gz", "unreadable", None),
        ("timestamp.gz", "raw_altered", None),
    ]
    unreadable_ranges = {
        (row.replica_offset, row.replica_length)
        for row in findings
        if row.finding == "unreadable"
    }
    assert unreadable_ranges == {(len(members[0] + members[1]), len(members[2]))}
    with pytest.raises(ValueError, match="both be named"):
        hash_archives(spark, replica_dirs[0], name_pattern=r"[^/]+$")


def test_random_corruption_findings_match_record_by_record_comparison(spark, tmp_path):
    rng = random.Random(0)
    sides = ({}, {})
    expected = []
    for name in ("a.warc", "b.warc", "c.warc.gz", "d.warc.gz"):
        primary = {
            number: record(number, rng.randbytes(rng.randint(30, 9000)))
            for number in range(150)
        }
        replica = {
            number: corrupt_byte(data) if rng.random() < 0.02 else data
            for number, data in primary.items()
        }
        del replica[rng.randrange(120, 150)]
        replica[999] = record(999)
        offsets = [
            dict(zip(records, accumulate(map(len, records.values()), initial=0)))
            for records in (primary, replica)
        ]
        for number in primary.keys() | replica.keys():
            primary_offset, replica_offset = (
                side_offsets.get(number) for side_offsets in offsets
            )
            if None in (primary_offset, replica_offset):
                expected.append(
                    (
                        name,
                        "missing" if replica_offset is None else "unexpected",
                        f"<{number}>",
                        primary_offset,
                        replica_offset,
                    )
                )
            elif (primary[number], primary_offset) != (replica[number], replica_offset):
                finding = "moved" if primary[number] == replica[number] else "altered"
                expected.append(
                    (name, finding, f"<{number}>", primary_offset, replica_offset)
                )
        for side, records in zip(sides, (primary, replica)):
            side[name] = [
                gzip.compress(data) if name.endswith(".gz") else data
                for data in records.values()
            ]
    findings_df = audit_replicas(
        spark,
        *[write(tmp_path / str(number), side) for number, side in enumerate(sides)],
    )
    columns = "archive", "finding", "record_id", "primary_offset", "replica_offset"
    assert_rows(
        findings_df.filter("finding != 'raw_altered'").select(*columns), expected
    )


def test_any_corrupt_byte_in_a_gzip_member_is_detected_without_affecting_other_members():
    members = [
        gzip.compress(record(number, b"page %d " % number * 50)) for number in range(5)
    ]
    intact_leaves = set(warc.gzip_leaves(members))
    unaffected_leaves = {
        leaf
        for leaf in intact_leaves
        if leaf.kind == warc.RECORD and leaf.record_id != "<2>"
    }
    for offset in range(len(members[2])):
        leaves = set(
            warc.gzip_leaves(
                [*members[:2], corrupt_byte(members[2], offset), *members[3:]]
            )
        )
        assert unaffected_leaves < leaves != intact_leaves


def test_records_larger_than_the_buffer_are_streamed(monkeypatch):
    monkeypatch.setattr(warc, "LOOK_AHEAD", 1000)
    monkeypatch.setattr(warc, "LOOK_BACK", 20_000)
    records = [
        record(1),
        record(2, record(3) + random.Random(0).randbytes(300_000)),
        record(4),
    ]
    members = [gzip.compress(data) for data in records]
    for chunks in (members, [members[0], corrupt_byte(members[1], -6), members[2]]):
        digests = [
            leaf.digest for leaf in warc.gzip_leaves(chunks) if leaf.kind == warc.RECORD
        ]
        assert digests == [hashlib.sha256(data).digest() for data in records]


def test_empty_replicas_have_no_findings(spark, tmp_path):
    assert (
        audit_replicas(
            spark, write(tmp_path / "a", {}), write(tmp_path / "b", {})
        ).collect()
        == []
    )
