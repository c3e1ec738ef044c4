"""Fixity tests using synthetic, deliberately corrupted WARC archives."""

import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from kerbflow.llm.fixity import RANGE_BYTES, ROOT_LEVEL, audit_replica, write_manifest
from kerbflow.llm.warc import read_spans
from tests.support import assert_same_rows


def make_record(record_id, block):
    id_header = f"WARC-Record-ID: <{record_id}>\r\n" if record_id else ""
    header = f"WARC/1.1\r\n{id_header}content-length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


def generate_records(prefix, count):
    rng = random.Random(prefix)
    return [
        make_record(f"{prefix}{n}", rng.randbytes(rng.randrange(3000)))
        for n in range(count)
    ]


def zipped(plain):
    return [gzip.compress(content, mtime=0) for content in plain]


def corrupt_byte(parts, part_index, byte_offset):
    corrupted = bytearray(parts[part_index])
    corrupted[byte_offset] ^= 1
    return [*parts[:part_index], bytes(corrupted), *parts[part_index + 1 :]]


def write_archive(folder, files):
    folder.mkdir()
    for name, parts in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(b"".join(parts))
    return str(folder)


def write_manifests(spark, tmp_path, **archives):
    for name, files in archives.items():
        write_manifest(
            spark, write_archive(tmp_path / name, files), f"{tmp_path}/{name}-manifest"
        )
    return [f"{tmp_path}/{name}-manifest" for name in archives]


@pytest.mark.parametrize(
    ("name", "form"), [("in it/ä.warc", list), ("a.warc.gz", zipped)]
)
def test_spans_cover_every_byte_exactly_once(spark, tmp_path, name, form):
    large_block = random.Random(1).randbytes(9_000_000)
    blocks = {
        "empty": b"",
        "nested": make_record("inner", b"x"),
        None: b"no id",
        "large": large_block,
    }
    parts = form([make_record(*item) for item in blocks.items()] * 2)
    parts[3:3] = [b"stray bytes WARC/ \x1f\x8b\x08"]
    parts.append(parts[0][:-5])
    archive_dir = write_archive(
        tmp_path / "with space", {name: parts, "notes.txt": [b"ignored"]}
    )

    ids = [key and f"<{key}>" for key in blocks] * 2
    offsets = accumulate(map(len, parts), initial=0)
    expected = [
        (name, offset, len(part), record_id, hashlib.sha256(part).hexdigest())
        for offset, part, record_id in zip(
            offsets, parts, [*ids[:3], None, *ids[3:], None]
        )
    ]
    assert_same_rows(read_spans(spark, archive_dir).collect(), expected)


def test_locates_each_corruption_type_and_only_affected_branches_differ(
    spark, tmp_path
):
    a = generate_records("a", 900)
    b = zipped(generate_records("b", 300))
    c = generate_records("c", 5)
    d = generate_records("d", 3)
    unchanged = {"same.warc": generate_records("s", 50) * 2, "empty.warc": []}
    primary = {
        "a.warc": a,
        "b.warc.gz": b,
        "c.warc": c,
        "d.warc": d,
        "lost.warc": generate_records("l", 1),
    }
    replica = {
        "a.warc": corrupt_byte(a, 700, -10),
        "b.warc.gz": corrupt_byte(corrupt_byte(b, 0, 0), 200, 40),
        "c.warc": [c[0], c[2], c[1], c[3]],
        "d.warc": [*d, d[0]],
    }
    manifest_dirs = write_manifests(
        spark, tmp_path, primary=primary | unchanged, replica=replica | unchanged
    )
    findings = audit_replica(spark, *manifest_dirs)

    def get_offset(parts, part_index):
        return sum(map(len, parts[:part_index]))

    assert_same_rows(
        findings.select(
            *findings.columns[:3], "primary_offset", "replica_offset"
        ).collect(),
        [
            ("a.warc", "<a700>", "altered", get_offset(a, 700), get_offset(a, 700)),
            ("b.warc.gz", "<b0>", "altered", 0, 0),
            ("b.warc.gz", "<b200>", "altered", get_offset(b, 200), get_offset(b, 200)),
            ("c.warc", "<c1>", "moved", get_offset(c, 1), len(c[0] + c[2])),
            ("c.warc", "<c2>", "moved", get_offset(c, 2), get_offset(c, 1)),
            ("c.warc", "<c4>", "missing", get_offset(c, 4), None),
            ("d.warc", "<d0>", "unexpected", None, get_offset(d, 3)),
            ("lost.warc", "<l0>", "missing", 0, None),
        ],
    )
    primary_nodes, replica_nodes = (
        spark.read.parquet(f"{manifest_dir}/nodes") for manifest_dir in manifest_dirs
    )
    mismatched_nodes = (
        primary_nodes.subtract(replica_nodes)
        .filter("file IN ('a.warc', 'same.warc')")
        .collect()
    )
    assert sorted(node.level for node in mismatched_nodes) == list(
        range(ROOT_LEVEL + 1)
    )
    assert [n.position for n in mismatched_nodes if n.level == 0] == [
        get_offset(a, 700) // RANGE_BYTES
    ]
    assert audit_replica(spark, manifest_dirs[0], manifest_dirs[0]).collect() == []


def test_empty_archives_have_no_findings(spark, tmp_path):
    assert (
        audit_replica(
            spark, *write_manifests(spark, tmp_path, primary={}, replica={})
        ).collect()
        == []
    )
