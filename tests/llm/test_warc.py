"""Archives: an exact round trip, and skipping by header."""

from __future__ import annotations

import base64
import hashlib
import io

from pyspark.sql import functions as F

from flightnet.llm import warc


def test_round_trip(spark, scratch):
    # Pages made up for the test; one holds what looks like another record.
    pages = [(5, "http://a/", "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (3, None, None), (9, "http://b/\r\nX: 1", ""), (7, "http://c/", "same"), (2, "u", "same"), (8, "u", "same"), (11, "u", "𝄞" * 100_000), (12, "u", "end\r\n\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    warc.write(warc.records(df), f"{scratch}/all")
    got = {r.record_id: r for r in warc.read(spark, f"{scratch}/all").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        r = got[f"<urn:page:{page}>"]
        assert r.payload_length == len(payload)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", f"<urn:page:{first}>"))
        assert r.payload == (payload if page == first else None)


def test_headers_decide_before_payloads(spark, scratch):
    df = spark.createDataFrame([(i, "u", "same" if i % 2 else str(i)) for i in range(20)], "page_id long, url string, html string")
    warc.write(warc.records(df), f"{scratch}/some")
    rows = warc.read(spark, f"{scratch}/some").where(F.col("record_type") == "revisit")
    assert rows.count() == 9 and rows.where("refers_to = '<urn:page:1>'").count() == 9

    class Counting(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            self.taken += n
            return super().read(n)

    data = b"".join(b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 1000\r\n\r\n%s\r\n\r\n" % (t, b"x" * 1000) for t in (b"request", b"response"))
    stream = Counting(data)
    assert len(list(warc.parse(stream, {"record_type": {"response"}}, True))) == 1 and stream.taken == 1000


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write(warc.records(df), f"{scratch}/none")
    assert warc.read(spark, f"{scratch}/none").count() == 0
