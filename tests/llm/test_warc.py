import base64
import hashlib

from martcraft.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string"


def round_trip(spark, folder, rows, **options):
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(folder / "archive"), **options)
    chunks = sorted(read_archives(spark, str(folder / "archive")).collect(), key=lambda r: (r["page"], r["chunk"]))
    return chunks, {r["page"]: r for r in chunks if r["complete"]}


def test_payloads_survive_in_chunks(spark, tmp_path):
    """Pages made up to look like record heads, with line ends at chunk borders and characters cut in two."""
    texts = ["", None, "a", "é" * 999, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40, "\r\n" * 500, "\n\r", "a", "日本" * 77]
    chunks, whole = round_trip(spark, tmp_path, [(i, "http://a/b c", t) for i, t in enumerate(texts)], segment_bytes=100)
    first = {}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        row, original = whole[i], first.setdefault(payload, i)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        if original == i:
            own = [r for r in chunks if r["page"] == i]
            assert b"".join(r["payload"] for r in own) == payload
            assert all(len(r["payload"]) <= 100 for r in own)


def test_short_payloads_can_all_be_responses(spark, tmp_path):
    _, whole = round_trip(spark, tmp_path, [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], min_revisit_bytes=3)
    assert [whole[i]["record_type"] for i in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == ([], {})
