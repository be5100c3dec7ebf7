import base64
import hashlib

from mercato.llm import warc
from mercato.llm.work import open_shared

#: Made-up pages: equal payloads, a null and an empty one, a repeated row and an awkward address.
PAGES = [
    (3, "http://a.example/3", "<p>same</p>"),
    (1, "http://a.example/1?q=ä b\r\nX: y", "<p>same</p>"),
    (2, None, None),
    (5, "http://a.example/5", ""),
    (4, "http://a.example/4", "<p>é\r\n\r\nWARC/1.1</p>" * 500),
    (1, "http://a.example/1?q=ä b\r\nX: y", "<p>same</p>"),
]


def read(spark, **options):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' as digest")
    manifest = warc.write_warc(pages, **options)
    return manifest, warc.read_warc(manifest, keep_payload=True).orderBy("page_id").collect()


def test_records_come_back(spark):
    manifest, rows = read(spark, roll_bytes=100)
    first = {"<p>same</p>": 1, "": 2}
    texts = {i: html or "" for i, _, html in PAGES}
    assert [r["page_id"] for r in rows] == [1, 1, 2, 3, 4, 5]
    for r in rows:
        raw = texts[r["page_id"]].encode()
        origin = first.get(texts[r["page_id"]], r["page_id"])
        assert r["payload_bytes"] == len(raw)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r["record_type"] == ("response" if origin == r["page_id"] else "revisit")
        assert r["refers_to"] == (None if origin == r["page_id"] else origin)
        assert r["payload"] == (raw if origin == r["page_id"] else None)
    assert sum(r["records"] for r in manifest.collect()) == len(PAGES)


def test_small_payloads_are_never_revisits_and_files_are_deterministic(spark):
    bytes_of = lambda m: [open_shared(r["folder"], r["file"]).read() for r in m.orderBy("file").collect()]
    manifest, rows = read(spark, min_revisit_bytes=5)
    assert {r["page_id"] for r in rows if r["record_type"] == "revisit"} == {3}
    assert bytes_of(manifest) == bytes_of(read(spark, min_revisit_bytes=5)[0])


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_warc(warc.write_warc(none)).count() == 0


def test_a_repeated_page_id_keeps_all_its_payloads(spark):
    pages = spark.createDataFrame([("1", "", "x"), ("2", "", "x"), ("2", "", "y"), ("None", "", "z"), (None, "", "z")], "page_id string, url string, html string")
    rows = warc.read_warc(warc.write_warc(pages), "string", keep_payload=True).collect()
    assert {(r["page_id"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in rows} == {
        ("1", None, b"x"), ("2", "1", None), ("2", None, b"y"), ("None", None, b"z"), (None, None, b"z")
    }
