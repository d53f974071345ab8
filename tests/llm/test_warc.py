"""Test WARC I/O and replica integrity audits using synthetic pages and simulated corruption."""

import gzip
import hashlib
import shutil
from base64 import b32encode
from collections import Counter
from pathlib import Path

import pytest

from gradecast.llm.corpus import materialize
from gradecast.llm.fixity import (
    audit_replicas,
    build_merkle_levels,
    find_mismatched_leaves,
    summarise_audit_by_record,
)
from gradecast.llm.warc import index_warc, read_warc, write_warc
from gradecast.sources.frames import create_local_dataframe
from tests.llm.corpora import make_prose, to_multiset

PAGES = [
    (f"https://example.org/{n}", f"<p>{make_prose(30, n)}</p>") for n in range(150)
]
PAGES += [
    (None, None),
    ("", ""),
    PAGES[0],
    ("https://example.org/x", "\r\n\r\nWARC/1.1\r\n" + make_prose(60_000, 1)),
]


@pytest.fixture(scope="module")
def original(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("warc") / "first replica"


@pytest.fixture(scope="module")
def catalogue(spark, original):
    pages_df = (
        create_local_dataframe(spark, PAGES, "url string, html string")
        .selectExpr("*", "0 AS offset")
        .repartition(4)
    )
    return write_warc(pages_df, str(original))


@pytest.fixture(scope="module")
def files(catalogue) -> list[list]:
    """Return the catalogue entries grouped by file."""
    entries = sorted(catalogue.collect())
    return [
        [entry for entry in entries if entry.file_name == name]
        for name in sorted({e.file_name for e in entries})
    ]


@pytest.fixture
def mirror(catalogue, original, tmp_path) -> Path:
    return shutil.copytree(original, tmp_path / "mirror")


def flip_bit(replica_dir: Path, entry, relative_offset: int) -> None:
    data = bytearray((replica_dir / entry.file_name).read_bytes())
    data[entry.offset + relative_offset] ^= 4
    (replica_dir / entry.file_name).write_bytes(data)


def test_round_trip_preserves_pages(spark, catalogue, original):
    assert to_multiset(index_warc(spark, str(original))) == to_multiset(catalogue)
    records_df = read_warc(catalogue, str(original))
    assert to_multiset(records_df.select("url", "block")) == Counter(
        (url, (html or "").encode()) for url, html in PAGES
    )
    assert catalogue.select("record_id").distinct().count() == len(PAGES)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in original.glob("*.warc.gz")
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    page_df = create_local_dataframe(
        spark, [("http://é.org/a b\r\nX: y", "page")], "url string, html string"
    )
    write_warc(page_df, f"{tmp_path}/out")
    assert (
        index_warc(spark, f"{tmp_path}/out").first().url
        == "http://%C3%A9.org/a%20b%0D%0AX:%20y"
    )


def test_indexing_continues_after_corrupt_record(spark, catalogue, files, mirror):
    flip_bit(mirror, files[0][3], 40)
    assert index_warc(spark, str(mirror)).exceptAll(catalogue).collect() == [
        (*files[0][3][:4], None, None)
    ]


def test_audit_locates_corrupt_truncated_missing_and_surplus_records(
    catalogue, files, original, tmp_path
):
    mirror = shutil.copytree(
        original,
        tmp_path / "mirror",
        ignore=shutil.ignore_patterns(files[3][0].file_name),
    )
    corrupt_entries = [files[0][0], files[0][17], files[0][-1]]
    for entry in corrupt_entries:
        flip_bit(mirror, entry, entry.length // 2)
    truncated_entry = files[1][-2]
    (mirror / truncated_entry.file_name).write_bytes(
        (original / truncated_entry.file_name).read_bytes()[
            : truncated_entry.offset + 5
        ]
    )
    with (mirror / files[2][0].file_name).open("ab") as file:
        file.write(b"left over")
    (mirror / "stray.warc.gz").write_bytes(b"not ours")

    expected = {entry[:2]: "1:corrupt" for entry in corrupt_entries} | {
        truncated_entry[:2]: "1:truncated"
    }
    expected |= {entry[:2]: "1:missing" for entry in (files[1][-1], *files[3])}
    expected |= {
        (files[2][0].file_name, len(files[2])): "1:surplus",
        ("stray.warc.gz", 0): "1:surplus",
    }
    findings_df = audit_replicas(
        catalogue.union(catalogue),
        [str(original), str(mirror), str(original)],
        fan_out=4,
    )
    summary_rows = summarise_audit_by_record(catalogue, findings_df).collect()
    assert {row[:2]: row.faults for row in summary_rows if not row.agree} == expected
    assert len(summary_rows) == len(PAGES) + 2


def test_audit_reports_records_lost_from_all_replicas(
    catalogue, files, original, tmp_path
):
    truncated_entry = files[1][-1]
    replicas = [tmp_path / "one", tmp_path / "other"]
    for replica in replicas:
        shutil.copytree(
            original, replica, ignore=shutil.ignore_patterns(files[0][0].file_name)
        )
        (replica / truncated_entry.file_name).write_bytes(
            (original / truncated_entry.file_name).read_bytes()[:-1]
        )
    faults_df = summarise_audit_by_record(
        catalogue, audit_replicas(catalogue, list(map(str, replicas)))
    ).filter("NOT agree")
    expected = {entry[:2]: "0:missing,1:missing" for entry in files[0]} | {
        truncated_entry[:2]: "0:truncated,1:truncated"
    }
    assert {row[:2]: row.faults for row in faults_df.collect()} == expected


def make_uncompressed_member(record_id: int, block: bytes, digest: str) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {len(block)}"
    return gzip.compress(
        b"\r\n\r\n".join([header.encode(), block, b""]), compresslevel=0, mtime=0
    )


def test_audit_flags_tampered_and_substituted_records(spark, tmp_path):
    sha1 = hashlib.sha1(b"pay 10")
    digests = [
        f"sha1:{b32encode(sha1.digest()).decode()}",
        f"SHA1:{sha1.hexdigest()}",
        "unheard-of:1",
    ]
    members = [make_uncompressed_member(n, b"pay 10", digests[n % 3]) for n in range(5)]
    tampered_members = [
        make_uncompressed_member(0, b"pay 99", digests[0]),
        members[4],
        *members[2:],
    ]
    for name, content in (("true", members), ("forged", tampered_members)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(b"".join(content))
    catalogue = index_warc(spark, f"{tmp_path}/true")
    summary_df = summarise_audit_by_record(
        catalogue, audit_replicas(catalogue, [f"{tmp_path}/forged", f"{tmp_path}/true"])
    )
    assert [row.faults for row in summary_df.orderBy("position").collect()] == [
        "0:corrupt",
        "0:foreign",
        "",
        "",
        "",
    ]


def test_identical_and_empty_replicas_produce_no_findings(
    spark, catalogue, original, mirror, tmp_path
):
    assert audit_replicas(catalogue, [str(original), str(mirror)]).isEmpty()
    empty_catalogue = write_warc(
        create_local_dataframe(spark, [], "url string, html string"),
        f"{tmp_path}/empty",
    )
    assert audit_replicas(empty_catalogue, [f"{tmp_path}/empty"] * 2).isEmpty()


def test_corruption_changes_one_merkle_node_per_level_and_traversal_starts_at_roots(
    catalogue, files, original, mirror
):
    flip_bit(mirror, files[1][21], 30)
    levels = build_merkle_levels(
        catalogue,
        [str(original), str(mirror)],
        lambda df: materialize(df, "nodes"),
        fan_out=4,
    )
    assert [
        level.drop("replica").distinct().count() - level.count() // 2
        for level in levels
    ] == [1, 1, 1, 1]
    assert find_mismatched_leaves(levels, fan_out=4).collect() == [files[1][21][:2]]
    assert find_mismatched_leaves(
        [*levels[:-1], levels[-1].filter("replica = 0")], fan_out=4
    ).isEmpty()
