import hashlib

import pytest
from rows import TEXTS

from touchline.llm import warc


def archived(spark, folder, rows):
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    return warc.read_archives(spark, folder).collect()


@pytest.mark.parametrize("archive_bytes", [1 << 28, 1000])
def test_pages_come_back_whole_and_equal_ones_refer_to_the_largest_id(spark, scratch, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    same, long = "<p>é</p>" * 200, "x" * 999
    texts = [*TEXTS, same, same, long, long, same, *[f"<html><body>{i} common words</body></html>" * 9 for i in range(300)]]
    rows = [(i - 3, None if i % 7 == 0 else f"http://h.com/{i}\n?ü", t) for i, t in enumerate(texts)]
    found = {r.page_id: r for r in archived(spark, f"{scratch}/pages", rows)}
    assert len(found) == len(rows)
    last = {t: i for i, _, t in rows if len((t or "").encode()) >= 1000}
    for i, url, text in rows:
        payload, row = (text or "").encode(), found[i]
        refers_to = last.get(text, i)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.url == (url and url.replace("\n", "%0A"))
        if refers_to == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", refers_to, None)


def test_no_pages_and_missing_ids(spark, scratch):
    assert archived(spark, f"{scratch}/none", []) == []
    rows = [(None, None, "y" * 2000), (None, None, "y" * 2000), (5, None, "y" * 2000)]
    assert sorted((r.page_id or 0, r.record_type) for r in archived(spark, f"{scratch}/ids", rows)) == [
        (0, "response"), (0, "response"), (5, "response")]
