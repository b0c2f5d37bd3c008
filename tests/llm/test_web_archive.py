"""Web archives in ZIP packages: written, read by ranges, and read from packages that other tools made."""

from __future__ import annotations

import io
import struct
import zipfile

import pytest

from friendgraph.llm import web_archive

PAGES = "page_id long, url string, html string, offset string, path string"


def rows_of(spark, pages, folder, **options):
    packages = web_archive.write_archives(spark.createDataFrame([(*p, "x", "y") for p in pages], PAGES), folder, **options)
    return packages, web_archive.read_archives(packages, stretch_bytes=300).collect()


def test_pages_come_back_and_copies_refer_to_the_largest_id(spark, scratch_dir):
    same = "<p>same é</p>"
    pages = [(1, "http://a.example/", same), (2, None, same), (3, "http://b.example/\r\nX: é", "WARC/1.1\r\n\r\n"), (9, "u", same),
             (4, "u", None), (5, "u", ""), (6, "u", "long " * 50_000), (None, "u", "no id"), (6, "u", "long " * 50_000)]
    packages, found = rows_of(spark, pages, scratch_dir, package_bytes=200)
    assert packages.count() > 2
    assert packages.select("path").exceptAll(web_archive.find_packages(spark, scratch_dir)).count() <= packages.count()
    assert len(found) == len(pages)
    by_id = {r.record_id: r for r in found}
    assert {i: r.refers_to for i, r in by_id.items() if r.record_type == "revisit"} == {"1": "9", "2": "9", "4": "5"}
    assert all(len(r.payload) == r.payload_bytes for r in found if r.record_type == "response")
    assert bytes(by_id["9"].payload).decode() == same and by_id["9"].payload_digest == by_id["1"].payload_digest
    assert bytes(by_id["3"].payload) == b"WARC/1.1\r\n\r\n" and by_id["3"].target_uri == "http://b.example/%0D%0AX:%20%C3%A9"
    assert bytes(by_id[None].payload) == b"no id" and by_id["2"].target_uri == "urn:page:2"
    assert by_id["4"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing


def test_pages_after_a_full_package_go_to_the_next(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    packages = web_archive.write_archives(pages.coalesce(1), scratch_dir, package_bytes=2_000).collect()
    assert len(packages) > 2 and max(p.records for p in packages) > 1
    assert sum(p.records for p in packages) == 50
    found = web_archive.read_archives(web_archive.find_packages(spark, scratch_dir)).collect()
    assert sorted(int(r.record_id) for r in found) == list(range(50))


def test_short_payloads_are_stored_again(spark, scratch_dir):
    _, found = rows_of(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], scratch_dir, min_bytes=3)
    assert {r.record_id: r.refers_to for r in found} == {"1": None, "2": None, "3": "4", "4": None}


def test_no_pages_give_no_packages(spark, scratch_dir):
    packages, found = rows_of(spark, [], scratch_dir)
    assert packages.count() == 0 and found == []


def test_plain_archive_without_index_is_read_from_a_package_of_another_tool(spark, scratch_dir):
    records = b"".join(web_archive.warc_record(str(i), f"http://x.example/{i}", b"text %d" % i, None, "2024-01-01T00:00:00Z")
                       for i in range(20))
    with zipfile.ZipFile(f"{scratch_dir}/other.wacz", "w") as package:
        package.comment = b"with a comment PK\5\6 like a directory's end"
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/one.warc", records)
    found = web_archive.read_archives(web_archive.find_packages(spark, scratch_dir)).collect()
    assert sorted((int(r.record_id), bytes(r.payload)) for r in found) == [(i, b"text %d" % i) for i in range(20)]


def reader(data: bytes):
    return (lambda offset, size: data[offset:offset + size]), len(data)


def test_directory_of_a_large_package():
    """A package whose directory keeps all sizes and offsets in 64-bit fields, as one beyond 4 GB does."""
    content, name, full = b"stored content", b"archive/data.warc", 0xFFFFFFFF
    wide = struct.pack("<HHQQQ", 1, 24, len(content), len(content), 7)
    local = struct.pack("<4s5H3I2H", b"PK\3\4", 45, 0, 0, 0, 0, 0, full, full, len(name), len(wide)) + name + wide
    entry = struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 0, 0, 0, 0, 0, full, full, len(name), len(wide), 0, 0, 0, 0, full)
    directory = entry + name + wide
    start = 7 + len(local) + len(content)
    end = struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(directory), start)
    locator = struct.pack("<4sIQI", b"PK\6\7", 0, start + len(directory), 1)
    last = struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    data = b"before " + local + content + directory + end + locator + last
    assert zipfile.ZipFile(io.BytesIO(data)).namelist() == [name.decode()]
    (member,) = web_archive.package_members(*reader(data)).values()
    assert data[member.offset:member.offset + member.size] == content and member.stored


def test_files_that_cannot_be_read_by_ranges_are_refused():
    with pytest.raises(ValueError, match="no ZIP directory"):
        web_archive.package_members(*reader(b"plain text"))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/data.warc", b"x" * 100)
    with pytest.raises(ValueError, match="compressed"):
        list(web_archive.record_stretches(*reader(packed.getvalue()), 100))
