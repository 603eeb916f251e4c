"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starwright.llm.queries import warc_round_trip
from starwright.llm.warc import (
    RECORD_SCHEMA,
    read_archives,
    resolve_revisits,
    write_archives,
)
from starwright.llm.warc_format import (
    ArchiveError,
    FrameReader,
    format_record,
    parse_record,
    write_frames,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.rows import assert_rows, make_df

COLUMNS = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORDS = [format_record(FIELDS, generate_text(n, 200).encode()) for n in range(100)]


def archive(records) -> bytes:
    stream = io.BytesIO()
    write_frames(stream, records)
    return stream.getvalue()


def make_skippable_frame(magic: int, body: bytes) -> bytes:
    return struct.pack("<II", magic, len(body)) + body


def read_frames(content: bytes, max_bytes: int = 2**20) -> list[bytes]:
    return list(FrameReader(io.BytesIO(content), max_bytes))


def test_archive_starts_with_dictionary_required_to_decode_frames():
    content = archive(RECORDS)
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dictionary).decompressobj(
        read_across_frames=True
    )
    assert decoder.decompress(content[8 + size :]) == b"".join(RECORDS)
    assert read_frames(content) == RECORDS
    with pytest.raises(ArchiveError, match="cannot be decoded"):
        read_frames(content[8 + size :])


def test_reads_uncompressed_dictionaries_extension_frames_and_unknown_content_sizes():
    dictionary = zstandard.train_dictionary(2048, RECORDS)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    frames = [
        compress(RECORDS[0]),
        make_skippable_frame(0x184D2A50, b"x" * 50_000),
        compress(RECORDS[1]),
    ]
    assert (
        read_frames(
            make_skippable_frame(0x184D2A5D, dictionary.as_bytes()) + b"".join(frames)
        )
        == RECORDS[:2]
    )
    assert read_frames(archive(RECORDS[:1])) == RECORDS[:1] and read_frames(b"") == []


def test_rejects_corrupt_and_oversized_frames():
    content = archive(RECORDS)
    trailing_dictionary = content + make_skippable_frame(0x184D2A5D, b"x")
    bit_flipped = content[:-9] + bytes([content[-9] ^ 1]) + content[-8:]
    for corrupted in (
        content[:-3],
        content[:20],
        content + b"junk",
        trailing_dictionary,
        bit_flipped,
    ):
        with pytest.raises(ArchiveError):
            read_frames(corrupted)
    with pytest.raises(ArchiveError, match="more than"):
        read_frames(zstandard.compress(bytes(10**7)))


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date", b"Date", "missing fields: warc-date"),
        (b"WARC-Type:", b"WARC Type", "not a named field"),
        (b"Length: 5", b"Length: 6", "stated length"),
        (b"Length: 5", b"Length: five", "stated length"),
        (b"hello\r\n\r\n", b"hello\n\n\n\n", "stated length"),
        (
            b"Content-",
            b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-",
            "wrong warc",
        ),
    ],
)
def test_rejects_invalid_headers_and_lengths(old, new, message):
    record = format_record(FIELDS, b"hello")
    assert (
        parse_record(record.replace(b": resource", b":\r\n\tresource")).payload
        == b"hello"
    )
    with pytest.raises(ArchiveError, match=message):
        parse_record(record.replace(old, new))


@pytest.mark.parametrize("max_fetch_bytes", [0, 2**26])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, max_fetch_bytes
):
    bodies = [
        *EDGE_CASE_TEXTS[2:],
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 700_000),
    ]
    pages = [(10 + n, f"http://a.test/{n}", body) for n, body in enumerate(bodies)]
    edge_cases = [
        (2, None, None),
        (1, "http://b\r\nWARC-Type: x", ""),
        (None, "", "one"),
        pages[0],
    ]
    archive_dir = str(tmp_path / "new archives")
    assert write_archives(
        with_clashing_columns(make_df(COLUMNS, pages + edge_cases)), archive_dir
    ) == len(pages + edge_cases)
    field_names = ["page-id", "warc-type", "refers-to-page-id", "warc-target-uri"]
    records_df = read_archives(
        spark, archive_dir, max_fetch_bytes=max_fetch_bytes
    ).select(
        *(F.col("fields")[name].alias(name) for name in field_names),
        F.col("payload").cast("string"),
    )
    assert_rows(
        records_df,
        " ".join([*field_names, "payload"]),
        [(str(n), "response", None, url, body) for n, url, body in [*pages, pages[0]]]
        + [("1", "response", None, "http://b%0D%0AWARC-Type:%20x", "")]
        + [
            ("2", "revisit", "1", "about:blank", ""),
            (None, "revisit", "11", "about:blank", ""),
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(make_df(COLUMNS, pages), archive_dir)


def test_resolves_revisit_payloads_across_archives(spark, tmp_path, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bodies = [*EDGE_CASE_TEXTS * 2, *["much copied"] * 40]
    pages = [(n, None, body) for n, body in enumerate(bodies)] + [(3, None, bodies[3])]
    write_archives(make_df(COLUMNS, pages), str(tmp_path / "pages"))
    clashing_columns = {name: F.lit(name) for name in ("digest", "is_revisit", "_salt")}
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "pages")).withColumns(clashing_columns)
    )
    payloads_df = records_df.select(
        F.col("fields")["page-id"].alias("id"), F.col("payload").cast("string")
    )
    assert_rows(
        payloads_df, "id payload", [(str(n), body or "") for n, _, body in pages]
    )


def test_revisit_of_truncated_record_has_null_payload(spark, tmp_path):
    fields_with_digest = FIELDS | {"WARC-Payload-Digest": "sha1:" + "A" * 32}
    truncated = format_record(
        fields_with_digest | {"WARC-Truncated": "length"}, b"half"
    )
    revisit = format_record(fields_with_digest | {"WARC-Type": "revisit"}, b"")
    (tmp_path / "a.warc.zst").write_bytes(archive([truncated, revisit, b"no record"]))
    rows = sorted(
        resolve_revisits(read_archives(spark, str(tmp_path), strict=False)).collect()
    )
    assert [row.payload for row in rows] == [b"half", None, None]
    assert resolve_revisits(make_df(RECORD_SCHEMA, [])).isEmpty()


def test_corrupt_records_raise_in_strict_mode_and_become_error_rows_otherwise(
    spark, tmp_path
):
    content = archive([RECORDS[0], b"no record", RECORDS[1], RECORDS[2]])
    (tmp_path / "cut.warc.zst").write_bytes(content[:-5])
    rows = sorted(read_archives(spark, str(tmp_path), strict=False).collect())
    assert [(row.error or "")[:11] for row in rows] == [
        "",
        "unknown ver",
        "",
        "the archive",
    ]
    with pytest.raises(PythonException, match=f"cut.warc.zst at byte {rows[1].offset}"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(COLUMNS, []), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_sample_pages_round_trip(spark, data_dirs):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_input_rows(data_dirs["sf0.1"], "pages"), key=lambda row: row["page_id"]
    ):
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_reference = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_reference))
    columns = "page_id payload_bytes payload_digest record_type refers_to"
    assert_rows(warc_round_trip(spark, data_dirs["sf0.1"]), columns, expected)
