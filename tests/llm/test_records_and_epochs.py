"""Archive bodies of all kinds, and leaves of a mix that run out of words."""

import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, warc

PAGE = b"<p>eins</p><p>zwei"


def response(body, **headers):
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in headers.items()]
    return "\r\n".join(["HTTP/1.1 200 OK", *lines]).encode() + b"\r\n\r\n" + body


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (response(PAGE, CONTENT_TYPE="TEXT/HTML; Charset=UTF-8"), "eins\nzwei"),
        (response(zlib.compress(PAGE), Content_Encoding="deflate"), "eins\nzwei"),
        (response(zlib.compress(PAGE)[2:-4], Content_Encoding="Deflate"), "eins\nzwei"),
        (response(PAGE, Content_Type="text/plain"), PAGE.decode()),
        (response(b"{}", Content_Type="application/ld+json"), "{}"),
        (response(b"\x89PNG\r\n\x1a\n\x00", Content_Type="image/png"), None),
        (response(b"\x0b\x02\x80", Content_Encoding="br"), None),
        (None, ""),
    ],
)
def test_only_readable_text_is_converted(block, text):
    records = warc.derive({"warc-type": "Response", "warc-record-id": "<urn:x>", "Warc-Date": "2026"}, block)
    assert [r["content"] for r in records[1:]] == ([] if text is None else [text])
    assert all(r["refers_to"] == "<urn:x>" and dict(r["headers"])["WARC-Date"] == "2026" for r in records)


def test_requests_give_no_records_in_any_case(spark):
    rows = spark.createDataFrame([({"warc-type": "request"}, b"GET /"), ({"WARC-TYPE": "response"}, b"x" * 10**6)], "headers map<string,string>, block binary")
    made = warc.derive_records(rows)
    assert made.groupBy("type").count().count() == 2 and made.count() == 2
    assert warc.derive_records(rows.limit(0)).count() == 0


def test_an_exhausted_leaf_begins_no_further_epoch(spark):
    """Leaf a can't fill its share in two readings; its texts without words are read twice too."""
    rows = [(i, "a", "one word" if i < 5 else "") for i in range(20)] + [(i, "b", "w " * 50) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    mixed = mixing.mix_to_weights(docs, {"source": F.col("source")}, {("a",): 5.0}, max_epochs=2)
    times = {r.doc_id: r["count"] for r in mixed.filter("source = 'a'").groupBy("doc_id").count().collect()}
    assert times == dict.fromkeys(range(20), 2)
