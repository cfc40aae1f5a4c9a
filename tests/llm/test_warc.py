import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from kerbside.llm import queries, warc
from kerbside.llm.warc_format import WarcError, labelled_digest, encode_member, records
from tests.llm.support import (
    PAGES_SCHEMA,
    make_text,
    sample,
    get_sample_dir,
    with_extra_columns,
    write_corpus,
)
from tests.support import create_df, sort_rows, rows

AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, "http://a/1", AT_LIMIT),
    (7, "http://a/7", AT_LIMIT),
    (7, "http://a/7", AT_LIMIT),
    (None, "http://a/none", AT_LIMIT),
    (-2, None, AT_LIMIT),
    (10, "http://a/10", BELOW_LIMIT),
    (11, "http://a/11", BELOW_LIMIT),
    (12, "", None),
    (13, "http://a/b c\r\nWARC-Type: revisit", ""),
    (14, "http://ü/", WARC_LIKE_PAYLOAD),
    (14, "http://a/long", make_text(1, 400_000)),
]


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != original_id
        type_and_original_id = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_original_id


def test_round_trip_of_sample_pages(spark):
    pages = sample("pages", "page_id", "url", "html")
    assert rows(queries.warc_round_trip(spark, get_sample_dir())) == sort_rows(
        expected_records(pages)
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_of_edge_case_pages(shuffling_spark, tmp_path, pages):
    corpus_dir = write_corpus(shuffling_spark, tmp_path, pages=(PAGES_SCHEMA, pages))
    assert rows(queries.warc_round_trip(shuffling_spark, corpus_dir)) == sort_rows(
        expected_records(pages)
    )


def test_each_record_is_an_independent_gzip_member(spark, tmp_path):
    output_dir = tmp_path / "with space"
    warc.write_archives(
        with_extra_columns(
            create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
            "payload",
            "content",
            "original",
        ),
        str(output_dir),
    )
    actual = warc.read_archives(warc.list_archives(spark, str(output_dir))).collect()
    assert len(actual) == len(EDGE_CASE_PAGES)
    assert {record.payload.decode() for record in actual} == {
        html or "" for _, _, html in EDGE_CASE_PAGES
    }
    assert {"about:invalid", "http://a/b%20c%0D%0AWARC-Type:%20revisit"} <= {
        record.url for record in actual
    }
    response_id = next(record.record_id for record in actual if record.page_id == 7)
    for record in actual:
        archive = (output_dir / Path(record.path).name).read_bytes()
        raw_record = gzip.decompress(
            archive[record.offset : record.offset + record.length]
        )
        assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert (f"WARC-Refers-To: {response_id}".encode() in raw_record) == (
            record.record_type == "revisit"
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(output_dir))


@pytest.mark.parametrize("step", [1, 7, 100_000])
def test_parsing_is_independent_of_chunk_size(step):
    blocks = [
        b"",
        random.Random(0).randbytes(40_000),
        WARC_LIKE_PAYLOAD.encode(),
        b"\0" * 5_000_000,
    ]
    stream = io.BytesIO(
        b"".join(encode_member({"WARC-Type": "resource"}, block, 6) for block in blocks)
    )
    assert [record.payload for record in records(lambda _: stream.read(step))] == blocks


def test_parses_headers_from_third_party_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nnote: a\r\n b\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length:2"
    (record,) = records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode())).read
    )
    assert (record.headers["note"], record.payload) == ("a b", b"hi")


# One valid gzip member, then deliberately corrupted members keyed by expected error message.
VALID_MEMBER = encode_member({"WARC-Type": "resource"}, b"some payload", 6)
CORRUPT_MEMBERS = {
    "cut off": VALID_MEMBER[:-3],
    "incorrect data check": VALID_MEMBER[:-8] + b"\0\0\0\0" + VALID_MEMBER[-4:],
    "incorrect header check": b"not gzip",
    "warc-block-digest": gzip.compress(
        gzip.decompress(VALID_MEMBER).replace(b"some", b"same")
    ),
    "warc-payload-digest": encode_member(
        {"WARC-Payload-Digest": labelled_digest(b"other")}, b"some payload", 6
    ),
    "where Content-Length says": gzip.compress(
        gzip.decompress(VALID_MEMBER).replace(b"Length: 12", b"Length: 11")
    ),
    "does not end": gzip.compress(gzip.decompress(VALID_MEMBER) * 2),
    "version line": gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"),
}


@pytest.mark.parametrize("fault", CORRUPT_MEMBERS)
def test_corrupt_member_error_includes_byte_offset(fault):
    with pytest.raises(WarcError, match=f"at byte {len(VALID_MEMBER)} .*{fault}"):
        list(records(io.BytesIO(VALID_MEMBER + CORRUPT_MEMBERS[fault]).read))
