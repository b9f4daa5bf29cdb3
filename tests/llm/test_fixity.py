"""Fixity audit tests using deliberately corrupted synthetic archives."""

import base64
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from gridload.llm.fixity import MerkleTrees, audit_replicas, build_trees
from gridload.llm.jobs import archive_audit
from gridload.llm.replicas import list_files, read_files
from gridload.llm.warc import ArchiveFile, archive_pages, list_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
)
from tests.support import collect_sorted_rows

SPANS = (2**10, 2**13, 2**62)


def record(record_id, block=None):
    block = block or generate_text(record_id, 20).encode() + bytes(range(256))
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Target-URI: http://example.com/{record_id}\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [record(record_id) for record_id in range(100)]
OFFSETS = [0, *itertools.accumulate(map(len, RECORDS))]
UNCOMPRESSED_ARCHIVE = b"".join(RECORDS)
GZIP_MEMBERS = [gzip.compress(record_bytes, mtime=0) for record_bytes in RECORDS]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def split_records(content, is_compressed):
    archive = ArchiveFile(io.BytesIO(content), "a.warc" + ".gz" * is_compressed)
    return archive.records(0, archive.size)


def write_replicas(base_dir, files):
    for (replica, name), content in files.items():
        (base_dir / replica / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / replica / name).write_bytes(content)
    return str(base_dir)


def build_replica_trees(spark, files):
    rows = [(replica, name, content) for (replica, name), content in files]
    return build_trees(
        list_records(
            create_df(spark, rows, "replica string, file_name string, content binary")
        ),
        SPANS,
    )


def collect_faults(trees, replicas):
    return collect_sorted_rows(
        audit_replicas(trees, replicas), "file_name", "replica", "offset", "fault"
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.booleans(), st.integers(0, 2000), st.integers(0, 700), st.binary(max_size=9))
def test_records_cover_corrupted_file_without_gaps_or_overlaps(
    is_compressed, offset, n_removed, inserted
):
    original = b"".join((GZIP_MEMBERS if is_compressed else RECORDS)[:9])
    content = original[:offset] + inserted + original[offset + n_removed :]
    records = list(split_records(content, is_compressed))
    assert b"".join(content[r.offset :][: r.length] for r in records) == content
    assert records[-1].is_sound and records[-1].target_uri == "http://example.com/8"


def test_audit_locates_each_type_of_corruption(spark, either_scale):
    same_size_records = [record(0, bytes([byte]) * 9) for byte in b"xyz"]
    copies_by_file = {
        "intact": [UNCOMPRESSED_ARCHIVE] * 3,
        "block": [
            UNCOMPRESSED_ARCHIVE,
            flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[71] - 9),
            UNCOMPRESSED_ARCHIVE,
        ],
        "framing": [
            flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[3]),
            UNCOMPRESSED_ARCHIVE,
            flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[90] + 30),
        ],
        "outvoted": [
            UNCOMPRESSED_ARCHIVE,
            *[flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[1] - 9)] * 2,
        ],
        "short": [
            UNCOMPRESSED_ARCHIVE,
            UNCOMPRESSED_ARCHIVE,
            UNCOMPRESSED_ARCHIVE[: OFFSETS[98] + 5],
        ],
        "long": [
            UNCOMPRESSED_ARCHIVE + RECORDS[0],
            UNCOMPRESSED_ARCHIVE,
            UNCOMPRESSED_ARCHIVE,
        ],
        "lost": [UNCOMPRESSED_ARCHIVE, UNCOMPRESSED_ARCHIVE],
        "void": [RECORDS[0], None, b""],
        "split": same_size_records,
        "rotten": [flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[9] - 9)] * 3,
    }
    files = [
        ((r, name), content)
        for name, copies in copies_by_file.items()
        for r, content in zip("abc", copies)
    ]
    assert collect_faults(build_replica_trees(spark, [*files, files[0]]), "abc") == [
        ("block", "b", OFFSETS[70], "altered"),
        ("framing", "a", OFFSETS[3], "altered"),
        ("framing", "c", OFFSETS[90], "altered"),
        ("long", "a", OFFSETS[100], "unexpected"),
        ("lost", "c", 0, "missing_file"),
        *(("outvoted", replica, 0, "altered") for replica in "bc"),
        *(("rotten", replica, OFFSETS[8], "unsound_everywhere") for replica in "abc"),
        ("short", "c", OFFSETS[98], "altered"),
        ("short", "c", OFFSETS[99], "missing"),
        *(("split", replica, 0, "disputed") for replica in "abc"),
        *(("void", replica, 0, "altered") for replica in "bc"),
    ]


def test_length_change_reports_one_fault_and_one_shifted_range(spark):
    mid_record = OFFSETS[41] - 9
    record_start = OFFSETS[40]
    record_end = OFFSETS[41]
    cases = {
        "byte added": (
            UNCOMPRESSED_ARCHIVE[:mid_record]
            + b"!"
            + UNCOMPRESSED_ARCHIVE[mid_record:],
            "altered",
            record_end,
            1,
        ),
        "byte between": (
            UNCOMPRESSED_ARCHIVE[:record_start]
            + b"!"
            + UNCOMPRESSED_ARCHIVE[record_start:],
            "unexpected",
            record_start,
            1,
        ),
        "byte lost": (
            UNCOMPRESSED_ARCHIVE[:mid_record] + UNCOMPRESSED_ARCHIVE[mid_record + 1 :],
            "altered",
            record_end,
            -1,
        ),
        "no record": (
            UNCOMPRESSED_ARCHIVE.replace(RECORDS[40], b""),
            "missing",
            record_end,
            record_start - record_end,
        ),
    }
    files = [(("a", name), content) for name, (content, *_) in cases.items()]
    files += [
        ((replica, name), UNCOMPRESSED_ARCHIVE) for name in cases for replica in "bc"
    ]
    findings = audit_replicas(build_replica_trees(spark, files), "abc")
    is_shifted = col("fault") == "shifted"
    assert collect_sorted_rows(
        findings.filter(~is_shifted), "file_name", "replica", "offset", "fault"
    ) == [(name, "a", record_start, fault) for name, (_, fault, *_) in cases.items()]
    assert collect_sorted_rows(
        findings.filter(is_shifted), "file_name", "offset", "found_offset", "length"
    ) == [
        (name, offset, offset + shift, len(UNCOMPRESSED_ARCHIVE) - offset)
        for name, (*_, offset, shift) in cases.items()
    ]


def test_audit_matches_brute_force_comparison_on_random_corruption(spark):
    rng, files, expected = random.Random(0), [], []
    for file_id in range(60):
        name, intact = (
            (f"{file_id}.gz", GZIP_MEMBERS) if file_id % 2 else (str(file_id), RECORDS)
        )
        has_record = {}
        for replica in "abc":
            content = bytearray(b"".join(intact))
            for offset in rng.sample(range(len(content)), rng.randrange(3)):
                n_removed, n_added = rng.choice(
                    [(1, 1), (1, 0), (0, 5), (900, 900), (2000, 0)]
                )
                content[offset : offset + n_removed] = rng.randbytes(n_added)
            files.append(((replica, name), bytes(content)))
            has_record[replica] = [record_bytes in content for record_bytes in intact]
        for replica, (n, record_bytes) in itertools.product(
            has_record, enumerate(intact)
        ):
            if (
                not has_record[replica][n]
                and sum(flags[n] for flags in has_record.values()) == 2
            ):
                expected.append(
                    (name, replica, hashlib.sha256(record_bytes).hexdigest())
                )
    findings = audit_replicas(build_replica_trees(spark, files), "abc").filter(
        "size(repair_from) = 2"
    )
    assert collect_sorted_rows(
        findings, "file_name", "replica", "expected_digest"
    ) == sorted(expected)


def test_findings_are_sufficient_to_repair_files(spark, tmp_path):
    intact = {
        "2024/a b.warc": UNCOMPRESSED_ARCHIVE,
        "b.WARC.gz": b"".join(GZIP_MEMBERS),
    }
    files = {
        ("x", name): content[:300] + content[302:] for name, content in intact.items()
    }
    files |= {
        ("y", name): flip_bit(content, len(content) - 20)
        for name, content in intact.items()
    }
    findings = archive_audit(spark, write_replicas(tmp_path / "the copies", files))
    findings = findings.filter("fault != 'shifted'").collect()
    assert len(findings) == 4
    for finding in findings:
        patch = files[finding.repair_from[0], finding.file_name][
            finding.repair_offset :
        ][: finding.length]
        assert hashlib.sha256(patch).hexdigest() == finding.expected_digest
        content = bytearray(files[finding.replica, finding.file_name])
        content[finding.found_offset : finding.found_offset + finding.found_length] = (
            patch
        )
        assert content == intact[finding.file_name]


def test_every_file_is_audited_or_reported(spark, tmp_path):
    names = ["x.warc.wet", "y.warc.open", "_z.warc", ".old/w.warc"]
    files = {
        (r, name): (
            flip_bit(UNCOMPRESSED_ARCHIVE, 300) if r == "b" else UNCOMPRESSED_ARCHIVE
        )
        for r in "ab"
        for name in names
    }
    files |= {
        ("a", "void.warc"): RECORDS[0],
        ("b", "void.warc"): b"",
        ("b", "index.cdx"): b"?",
    }
    findings = archive_audit(spark, write_replicas(tmp_path, files))
    assert collect_sorted_rows(findings, "replica", "fault", "file_name") == [
        *(("b", "altered", name) for name in sorted([*names, "void.warc"])),
        ("b", "not_an_archive", "index.cdx"),
    ]


def test_byte_range_reads_match_sequential_reads(spark, tmp_path):
    files = {
        ("a", "nested.warc"): RECORDS[0]
        + record(1, UNCOMPRESSED_ARCHIVE[:9000])
        + UNCOMPRESSED_ARCHIVE,
        ("a", "zeroed.warc"): UNCOMPRESSED_ARCHIVE[:3000]
        + bytes(5000)
        + UNCOMPRESSED_ARCHIVE[8000:],
        ("a", "unsound.warc"): b"".join(
            flip_bit(record_bytes, 300) for record_bytes in RECORDS[:9]
        )
        + UNCOMPRESSED_ARCHIVE,
        ("a", "members.warc.gz"): flip_bit(b"".join(GZIP_MEMBERS), 4100),
    }
    file_listing = list_files(spark, {"a": f"{write_replicas(tmp_path, files)}/a"})
    assert collect_sorted_rows(read_files(file_listing, range_bytes=2000)) == sorted(
        (*file_key, *parsed_record)
        for file_key, content in files.items()
        for parsed_record in split_records(content, "gz" in file_key[1])
    )


@pytest.mark.parametrize("is_compressed", [False, True])
def test_large_record_is_streamed_with_bounded_memory(is_compressed):
    large_record = record(0, bytes(2**26))
    content = gzip.compress(large_record, 1) if is_compressed else large_record
    tracemalloc.start()
    (parsed_record,) = split_records(content, is_compressed)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        parsed_record.is_sound
        and parsed_record.length == len(content)
        and peak_bytes < 2**23
    )


def test_audit_skips_records_under_matching_merkle_nodes(spark):
    trees = build_replica_trees(
        spark,
        [
            (("a", "f"), UNCOMPRESSED_ARCHIVE),
            (("b", "f"), flip_bit(UNCOMPRESSED_ARCHIVE, 300)),
        ],
    )
    fake_digest = when(col("offset") >= SPANS[0], col("replica")).otherwise(
        col("digest")
    )
    tampered = MerkleTrees(
        [trees.levels[0].withColumn("digest", fake_digest), *trees.levels[1:]], SPANS
    )
    assert collect_faults(tampered, "ab") == [("f", "b", 0, "altered")]


def test_merkle_root_depends_on_record_order(spark):
    first, second = record(1, b"x"), record(2, b"y")
    files = {
        ("a", "f"): first + second,
        ("b", "f"): first + second,
        ("c", "f"): second + first,
    }
    (_, a), (_, b), (_, c) = collect_sorted_rows(
        build_replica_trees(spark, files.items()).roots, "replica", "digest"
    )
    assert a == b != c


def test_archive_pages_produces_valid_records_for_any_content(spark):
    pages = [
        *EDGE_CASE_TEXTS,
        RECORDS[0][:150].decode(errors="ignore"),
        generate_text(1, 50_000),
    ]
    rows = [
        (n, f"http://example.com/{n}", html, "mine") for n, html in enumerate(pages)
    ]
    rows += [rows[0], (None, None, "%s", "mine")]
    pages_df = create_df(
        spark, rows, "page_id long, url string, html string, file_name string"
    )
    files = archive_pages(pages_df, "2024-01-01T00:00:00Z", file_bytes=100_000)
    records = list_records(files.withColumn("replica", lit("a")))
    expected = sorted((url or "about:blank", True) for _, url, *_ in rows)
    assert collect_sorted_rows(records, "target_uri", "is_sound") == expected
    assert "Exchange" not in get_physical_plan(records)
    compressed = archive_pages(
        pages_df.coalesce(1), "2024-01-01T00:00:00Z", 1000, compress=True
    ).collect()
    decompressed = b"".join(gzip.decompress(file.content) for file in compressed)
    assert len(compressed) > 3 and decompressed == b"".join(
        file.content for file in files.collect()
    )


def test_empty_input_returns_no_faults(spark):
    assert collect_faults(build_replica_trees(spark, []), "ab") == []
