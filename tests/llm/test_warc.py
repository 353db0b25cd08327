"""Round trips through web archives. The pages are made up for the tests."""

import hashlib
import io

import pyarrow.fs
import zstandard

from lapse.llm import warc
from lapse.session import new_run_path

SCHEMA = "page_id long, url string, html string, payload string"
LONG = "<p>ünï</p>" * 20
PAGES = [(1, "http://a/", None), (2, "http://b/\r\nX: 1", ""), (3, None, "short"), (4, "http://c/", "short"), (9, "http://d/", LONG),
         (5, "http://e/", LONG), (7, "http://f/", LONG), (8, "http://g/", "WARC/1.1\r\n\r\n" * 30000), (None, "http://h/", LONG), (5, "http://e/", LONG)]


def written(spark, pages, **options):
    folder = new_run_path(spark, "archives-test")
    docs = spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA).repartition(2)
    return folder, warc.write_archives(docs, folder, **options)


def test_round_trip(spark):
    folder, index = written(spark, PAGES, frame_bytes=1000, bundle_bytes=2000)
    assert index.select("bundle").distinct().count() > 1
    got = sorted((r["record_id"], r["url"], r["payload_bytes"], r["payload_digest"], r["refers_to"], r["payload"] and bytes(r["payload"]))
                 for r in warc.read_archives(spark, folder).collect())
    want = []
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        original = "5" if html == LONG and page_id != 5 else None
        want.append((str(page_id or "null"), url and url.replace("\r\n", "%0D%0A").replace(" ", "%20"), len(data), hashlib.sha256(data).hexdigest(),
                     original, None if original else data))
    key = lambda r: (r[0], r[3])
    assert sorted(((*r[:5], r[5] or (None if r[4] else b"")) for r in got), key=key) == sorted(want, key=key)


def test_one_record_is_found_through_the_index(spark):
    folder, _ = written(spark, PAGES, frame_bytes=1000)
    found = warc.find_records(spark, folder, spark.createDataFrame([("8",), ("4",), ("77",)], "record_id string"))
    assert {r["record_id"]: len(r["payload"]) for r in found.collect()} == {"8": 360000, "4": 5}


def test_bundles_are_ordinary_zstandard_files(spark):
    """Without the table, a plain decompressor sees whole records one after the other."""
    folder, index = written(spark, PAGES, frame_bytes=1000)
    fs, root = warc._open_folder(folder + "/bundles")
    text = b""
    for name in {r["bundle"] for r in index.collect()}:
        with fs.open_input_file(f"{root}/{name}") as f:
            text += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)


def test_no_pages(spark):
    folder, index = written(spark, [])
    assert index.count() == 0 and warc.read_archives(spark, folder).count() == 0
