from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, warc
from tablewright.llm.expected import get_sql_by_job
from tests.support import collect_counter, connect_duckdb, create_df, collect_dict

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a body that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (1, "http://example.com/a", "<p>é</p>"),
    (5, "http://example.com/b", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, None, None),
    (3, "http://example.com/c", ""),
    (
        4,
        "http://example.com/\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (6, "http://example.com/long", "<br>" * 1_500_000),
    *[(7, "http://example.com/twice", "twice")] * 2,
]


def record(record_id: int, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:n:{record_id}>\r\nNote: folded\r\n line\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_through_archives(as_if_large, tmp_path, pages):
    pages_df = create_df(as_if_large, pages, SCHEMA).withColumns(
        dict.fromkeys(["content", "record_id"], F.lit(0))
    )
    dtypes = {"page_id": "Int64", "url": "string", "html": "string"}
    pages_df.toPandas().astype(dtypes).to_parquet(tmp_path / "pages.parquet")
    actual = collect_counter(jobs.archive_pages(as_if_large, str(tmp_path)))
    with connect_duckdb(tmp_path) as connection:
        assert actual == Counter(
            connection.sql(get_sql_by_job()["archive_pages"]).fetchall()
        )
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert not pages or {
        (1, 9, digest, "revisit", 5),
        (5, 9, digest, "response", None),
    } <= set(actual)


def test_normalize_writes_one_gzip_member_per_record(spark, tmp_path):
    payloads = [bytes(range(256)) * repeats for repeats in (1, 0, 9_000, 2)]
    records = [record(record_id, payload) for record_id, payload in enumerate(payloads)]
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    source.mkdir()
    (source / "crawl 1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "none.warc.gz").write_bytes(gzip.compress(b""))
    for _ in range(2):
        assert collect_counter(
            warc.normalize(spark, str(source), str(target)), "records"
        ) == Counter([(4,), (0,)])

    archive = (target / "crawl 1.warc.gz").read_bytes()
    index_df = warc.read_index(spark, str(target))
    assert gzip.decompress(archive) == b"".join(records)
    entries = index_df.orderBy("offset").collect()
    assert [
        gzip.decompress(archive[row.offset : row.offset + row.length])
        for row in entries
    ] == records
    records_df = warc.read_records(
        index_df.where("record_id <> '<urn:n:1>'"), span_bytes=100
    )
    headers = F.col("headers")
    assert collect_dict(
        records_df, headers["warc-record-id"], headers["note"], "payload"
    ) == {
        f"<urn:n:{record_id}>": ("folded line", payloads[record_id])
        for record_id in (0, 2, 3)
    }


def test_normalize_handles_url_special_characters_in_output_path(spark, tmp_path):
    target = tmp_path / "crawl%20#2"
    (tmp_path / "a.gz").write_bytes(gzip.compress(record(0, b"whole")))
    warc.normalize(spark, str(tmp_path), str(target))
    assert sorted(path.name for path in target.iterdir()) == [
        "a.warc.gz",
        "a.warc.gz.idx",
    ]
    assert (
        warc.read_records(warc.read_index(spark, str(target))).first().payload
        == b"whole"
    )


@pytest.mark.parametrize(
    "target, complaint",
    [(".", "replace their inputs"), ("out", "both become .*/a.warc.gz")],
)
def test_normalize_rejects_input_overwrites_and_output_collisions(
    spark, tmp_path, target, complaint
):
    inputs = {
        "a.gz": gzip.compress(record(0, b"first")),
        "a.warc.gz": gzip.compress(record(1, b"second")),
    }
    for name, content in inputs.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(ValueError, match=complaint):
        warc.normalize(spark, str(tmp_path), f"{tmp_path}/{target}")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == inputs


def test_corrupt_archive_raises_with_file_name_and_writes_no_index(spark, tmp_path):
    # The archive is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record(0, b"whole") + record(1, b"x" * 100)[:-50])
    )
    with pytest.raises(Exception, match="cut.warc.gz is damaged after 1 records"):
        warc.normalize(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*.idx"))
