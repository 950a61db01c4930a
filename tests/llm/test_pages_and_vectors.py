"""URL filters, WARC derivatives and vector near-duplicates on small made-up rows."""

from __future__ import annotations

import gzip
import json
import time
import zlib

import numpy as np

from quarry.llm.embeddings import near_vectors
from quarry.llm.urls import UrlRule, judge_urls, page_links
from quarry.llm.warc import derivatives, derive_records, digest, plain_text, write_record

RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "bad.org", "/x"), UrlRule("block", "shop.com", "/"), UrlRule("allow", "ok.shop.com", "/"))


def test_blocks_reach_aliases_but_not_allowed_groups(spark):
    urls = {
        "http://a.bad.org/x1": ("bad.org/x", "block"), "http://BAD.org/y": ("org/", "allow"), "http://notbad.org/x": ("org/", "allow"),
        "http://shop.com/1?q": ("shop.com/", "block"), "http://shop.com": (None, "allow"), "http://alias.net/": (None, "block"),
        "http://far.net/": (None, "block"), "http://mixed.net/": (None, "allow"), "http://shop.com/2": ("shop.com/", "block"),
        "no address": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    links = [
        ("http://alias.net/", "http://shop.com/1?q"), ("http://far.net/", "http://hop.net/"), ("http://hop.net/", "http://alias.net/"),
        ("http://mixed.net/", "http://shop.com/2"), ("http://mixed.net/", "http://ok.shop.com/"), (None, "http://alias.net/"),
    ]
    pages = spark.createDataFrame([(u, "old", 1) for u in [*urls, "http://far.net/"]], "url string, verdict string, page int")
    rows = judge_urls(pages, RULES, spark.createDataFrame(links, "source string, target string")).collect()
    assert len(rows) == len(urls) + 1 and {r["url"]: (r["rule"], r["verdict"]) for r in rows} == urls
    assert {(r["host"], r["path"]) for r in rows if r["url"] == "http://BAD.org/y"} == {("bad.org", "/y")}
    none = spark.createDataFrame([], "source string, target string")
    assert judge_urls(pages.limit(0), RULES, none).count() == 0


def test_links_named_by_pages(spark):
    pages = [
        ("http://a.net/1", '<link href="/2" rel="canonical">'), ("http://b.net/1", '<meta http-equiv="refresh" content="0; url=http://c.net/">'),
        ("http://d.net/", '<link rel="icon" href="/i">'), (None, None),
    ]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(map(tuple, found)) == [("http://a.net/1", "http://a.net/2"), ("http://b.net/1", "http://c.net/")]


def test_relative_links_are_resolved(spark):
    leads = {
        "/2": "http://a.net/2", "page.html": "http://a.net/d/page.html", "?p=2": "http://a.net/d/1?p=2", "../up": "http://a.net/up",
        "//b.net/x": "http://b.net/x", "/x?a=1&amp;b=2": "http://a.net/x?a=1&b=2", "http://c.net/?a&amp;b": "http://c.net/?a&b",
        "https&#58;//d.net/": "https://d.net/", "//[bad/": "//[bad/", "?a=1&copy=2": "http://a.net/d/1?a=1&copy=2",
    }
    pages = [("http://a.net/d/1?q", f'<link rel="canonical" href="{x}">') for x in leads]
    pages += [("http://a.net/d/1?q", f'<meta http-equiv="refresh" content="0; url={x}">') for x in leads]
    pages += [("http://a.net/", '<base href="/e/"><link rel="canonical" href="f">')]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r["target"] for r in found) == sorted([*leads.values(), *leads.values(), "http://a.net/e/f"])


def _response(kind: str, body: bytes, id: str = "<urn:uuid:1>") -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nServer: s\r\n\r\n".encode() + body
    return write_record({"WARC-Type": "response", "WARC-Record-ID": id, "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Target-URI": "http://a.net/", "WARC-Payload-Digest": digest(body)}, http)


def test_derived_records_refer_to_their_response(spark):
    page = "<title>T &amp; t</title><body><script>no()</script><p>Grüße <b>an</b> alle</p><a href='/x'>x</a></body>".encode("latin-1")
    values = [
        _response("text/html; charset=latin-1", page), gzip.compress(_response("image/png", b"\x89PNG\r\n\r\n\x00")), b"no record", b"\x1f\x8bbroken", b"", None,
        write_record({"WARC-Type": "request", "WARC-Record-ID": "<r>"}, b"GET /"),
    ]
    made = spark.createDataFrame([(i, v, "old") for i, v in enumerate(values)], "n int, record binary, warc_type string")
    rows = derive_records(made).collect()
    assert sorted((r["n"], r["warc_type"]) for r in rows) == [(0, "conversion"), (0, "metadata"), (1, "metadata")]
    text = next(r for r in rows if r["warc_type"] == "conversion")
    meta = next(r for r in rows if r["warc_type"] == "metadata" and r["n"] == 0)
    assert text["refers_to"] == meta["refers_to"] == "<urn:uuid:1>"
    assert (text["concurrent_to"], meta["concurrent_to"]) == (meta["record_id"], text["record_id"])
    head, _, block = text["record"].partition(b"\r\n\r\n")
    assert block.decode() == "Grüße an alle\nx\r\n\r\n" and text["block_digest"] == digest(block[:-4])
    assert f"WARC-Refers-To: <urn:uuid:1>\r\n".encode() in head and f"Content-Length: {len(block) - 4}".encode() in head
    told = json.loads(meta["record"].partition(b"\r\n\r\n")[2])
    assert told["headers"]["server"] == ["s"] and told["source"]["warc-payload-digest"] == [told["payload-digest"]] == [digest(page)]
    assert told["title"] == "T & t" and told["links"] == ["/x"]
    assert derive_records(made).collect() == rows and derive_records(made.limit(0)).count() == 0


def test_coded_payloads_are_read_and_all_headers_kept():
    page = b"<p>" + b"Some words. " * 40 + b"</p><a href='/x'>x</a>"
    packed = gzip.compress(page)
    bare = zlib.compress(page)[2:-4]

    def chunked(data: bytes) -> bytes:
        return b"".join(b"%x;n=1\r\n%b\r\n" % (len(data[i : i + 50]), data[i : i + 50]) for i in range(0, len(data), 50)) + b"0\r\n\r\n"

    stored = [
        ("Content-Encoding: gzip", packed), ("Content-Encoding: deflate", zlib.compress(page)), ("Content-Encoding: deflate", bare),
        ("Transfer-Encoding: chunked", chunked(page)), ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(packed)),
        ("Transfer-Encoding: gzip, chunked", chunked(packed)), ("Content-Encoding: gzip", gzip.compress(page[:99]) + gzip.compress(page[99:])),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page), ("Content-Encoding: br", page),  # stored decoded
    ]
    for coding, payload in stored:
        meta, text = derivatives(_response(f"text/html\r\nSet-Cookie: a=1\r\nset-cookie: b=2\r\n{coding}", payload))
        assert text["record"].partition(b"\r\n\r\n")[2].decode().split() == ["Some", "words."] * 40 + ["x"], coding
        told = json.loads(meta["record"].partition(b"\r\n\r\n")[2])
        assert told["links"] == ["/x"] and told["payload-digest"] == digest(payload)
        assert told["headers"]["set-cookie"] == ["a=1", "b=2"] and told["source"]["warc-target-uri"] == ["http://a.net/"]
    cut = derivatives(_response("text/plain\r\nContent-Encoding: gzip", packed[:-9]))
    assert b"Some words." in cut[1]["record"]
    assert [d["warc_type"] for d in derivatives(_response("text/html\r\nContent-Encoding: br", bytes(range(256))))] == ["metadata"]


def test_malformed_pages_take_no_longer(spark):
    for piece in ("<script>a ", "<!-- a ", "<", "<title", "<title>x ", "<p <b "):
        page = piece * (2_000_000 // len(piece))
        begun = time.time()
        assert [d["warc_type"] for d in derivatives(_response("text/html", page.encode()))] == ["metadata", "conversion"]
        assert time.time() - begun < 20, piece
    assert plain_text("a<!-- x --><SCRIPT>b</p></script >c<p>d</P>e<!-- f > g<title>h") == "a c\nd\ne g h"


def test_vectors_link_within_their_length(spark):
    long, short = [1.0, 2.0, 3.0], [2.0, 1.0]
    rows = [(i, long, 1) for i in range(5)] + [(7, short, 1), (8, [4.0, 2.001], 1), (9, short, 2), (10, [*short, 0.0], 1), (11, [5.0], 1)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = {i: (4, 0) for i in range(5)} | {7: (1, 7), 8: (1, 7), 9: (0, 9), 10: (0, 10), 11: (0, 11)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((60, 24))
    vectors = [centres[i % 60] + random.standard_normal(24) * random.choice([0, 0.05, 0.12, 1]) for i in range(1500)]
    rows = [(i, v.tolist(), int(i % 60 % 3)) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [float("nan")] * 24, 1), (2003, rows[0][1], None), (2004, [1.0, 2.0], 0), (2005, [None, *[1.0] * 23], 0)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:1500]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(1500)
    for _ in range(1500):
        group = np.where(linked, group, 1500).min(axis=1)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(made).collect()}
    assert len(found) == len(rows) and all(found[i] == (0, i) for i in range(2000, 2006))
    true, got = linked.sum(axis=1) - 1, np.array([found[i][0] for i in range(1500)])
    assert true.sum() > 1000 and (got <= true).all() and got.sum() >= 0.97 * true.sum()
    assert np.mean([found[i][1] == group[i] for i in range(1500)]) > 0.97
    assert near_vectors(made.limit(0)).count() == 0
