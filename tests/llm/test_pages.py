"""URL verdicts, page text and archives on small invented pages."""

import gzip
import hashlib

from decennial.llm import page_text, url_filter, warc


def test_rules_and_templates(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "com/bad/": "block", "com/good/": "allow"}
    urls = ["HTTP://B.A.org/x/1?q", "http://a.org/y", "http://aa.org/x/1", "http://a.org", None, "no url", "x://net/?a#b"]
    urls += [f"http://shop.com/{part}/{n}" for part in ("bad", "good") for n in range(40)]
    urls += [f"http://ill.com/{part}{n}" for part in ("bad/", "bad/more/", "") for n in range(30)]
    frame = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge(frame, rules).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(7)] == [
        ("b.a.org", "/x/1", "a.org/x/", "block"), ("a.org", "/y", "org/", "allow"), ("aa.org", "/x/1", "org/", "allow"),
        ("a.org", "", None, rows[3].verdict), ("", "", None, rows[4].verdict), ("", "", None, rows[5].verdict),
        ("net", "/", None, rows[6].verdict)]
    assert {rows[i].template for i in range(7, 47)} == {"/bad/*"}
    # All labelled urls of this host are blocked, so its other pages are too.
    assert {rows[i].verdict for i in range(len(urls) - 30, len(urls))} == {"block"}
    assert url_filter.judge(frame.limit(0), rules).count() == 0


def test_sections_without_labels_keep_out_of_their_hosts_share(spark):
    urls = [f"http://big.com/{part}/{n}" for part in ("de", "en", "es") for n in range(60)]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    verdicts = {(r.template, r.verdict) for r in url_filter.judge(frame, {"com/de/": "block"}).collect()}
    assert verdicts == {("/de/*", "block"), ("/en/*", "allow"), ("/es/*", "allow")}


def test_small_sections_are_not_merged_before_their_labels_are_compared(spark):
    parts = {"en": 900, "de": 36, "pt": 30, "about": 2}
    urls = [f"http://big.com/{part}/{n}" for part, size in parts.items() for n in range(size)]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {(r.template, r.verdict) for r in url_filter.judge(frame, {"com/de/": "block"}).collect()}
    assert found == {("/en/*", "allow"), ("/de/*", "block"), ("/pt/*", "allow"), ("/*/*", "allow")}


def test_main_text(spark):
    frame = ("<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a>menu</a></nav>"
             "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; tail</h1><p>One <b>bo</b>ld\n line{}"
             "<br>next<p>last<div class=comments>Nice!</div></article><footer>end</footer></body>")
    plain = "<body><div class=top>Always the same words</div><div class=story><p>Story number {} goes on</div></body>"
    rows = [(i, f"http://a.b/{i}", frame.format(i)) for i in range(12)]
    rows += [(100 + i, f"http://plain.b/{i}", plain.format(i)) for i in range(12)]
    rows += [(200, None, None), (201, "http://a.b/", ""), (202, "http://a.b/", "just text"), (0, "http://a.b/0", frame.format(0))]
    texts = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()}
    assert texts[3] == "Head & tail One bold line3 next last"
    assert texts[104] == "Story number 4 goes on"
    assert (texts[200], texts[201], texts[202]) == ("", "", "just text")


def test_repetition_and_markup_overrule_each_other(spark):
    story = "<p>Story {0} begins</p><p>and <b>goes</b> on to part {0}</p>"
    kinds = {
        "notice": f"<body><article><h1>News</h1><div class=box>Read our rules</div>{story}</article><footer>Page {{0}}</footer>",
        "form": f"<body><form><div class=top>Always the same words</div>{story}</form>",
        "widget": f"<body><div class='elementor-widget-x'><article>{story}</article></div><div class=comments>Reply {{0}}</div>",
    }
    rows = [(f"{kind}{i}", f"http://{kind}.b/{i}", html.format(i)) for kind, html in kinds.items() for i in range(12)]
    rows.append(("single", "http://single.b/", "<nav>Menu</nav><div class=ad>Buy</div><article>Only text</article>"))
    texts = {r.page: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page string, url string, html string"), ["page"]).collect()}
    expected = "Story 7 begins and goes on to part 7"
    assert (texts["notice7"], texts["form7"], texts["widget7"]) == (f"News {expected}", expected, expected)
    assert texts["single"] == "Only text"


def test_pages_list_only_their_own_nodes(spark):
    html = "<body><div id='top-{0}'>Top</div><article>Text {1}</article>"
    rows = [(i, "a.b", html.format("ab"[i % 2], i)) for i in range(20)]
    found = page_text.unimportant_nodes(spark.createDataFrame(rows, "_row long, host string, html string")).collect()
    assert sorted(r._row for r in found) == list(range(20))


def test_frame_and_article_on_small_and_large_hosts(spark):
    story = "<h1>Title {0}</h1><h2>Background</h2><p>Story {0} begins</p><div class=body><h2>More</h2><p>It ends {0}</p></div>"
    expected = "Title {0} Background Story {0} begins More It ends {0}"
    around = {
        "named": "<header>Logo {0}</header><div class=sidebar>Side {0}</div><form>Mail {0}</form><article>%s</article>",
        "classes": "<div class='content no-ads'><article class='post category-social'>%s</article></div>",
        "hidden": "<article>%s<noscript><p>Turn on {0}</p></noscript><svg><g><text>Axis {0}</text></g></svg></article>",
        "wrapped": "<form><div class=page-header>Hello {0}</div><main>%s</main></form><aside><article>Teaser {0}</article></aside>",
        "header": "<article><header>By author {0}</header>%s<div class=comments><article>Reply {0}</article></div></article>",
    }
    rows = [(f"{kind}{n}-{i}", f"http://{kind}{n}.b/{i}", ("<body>" + html % story).format(i))
            for kind, html in around.items() for n in (3, 40) for i in range(n)]
    texts = {r.page: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page string, url string, html string"), ["page"]).collect()}
    assert texts == {page: expected.format(page.split("-")[1]) for page, _, _ in rows}


def test_archives_round_trip(spark, tmp_folder):
    long = "ä" * 80
    rows = [(5, "http://a", long), (3, "http://b\n", long), (7, None, long), (1, "u", "short"), (2, "u", "short"),
            (9, "u", None), (None, "u", long), (11, "u", "\r\n\r\n" + "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"{tmp_folder}/archives"
    warc.write_archives(warc.page_records(pages), folder)
    back = warc.read_archives(spark, folder)
    found = {r.record_id: r for r in back.collect()}
    assert len(found) == len(rows)
    assert found["<urn:page:3>"].payload.decode() == long and found["<urn:page:3>"].target_uri == "http://b%0A"
    for page in (5, 7):
        record = found[f"<urn:page:{page}>"]
        assert (record.warc_type, record.refers_to, record.payload, record.payload_bytes) == ("revisit", "<urn:page:3>", None, 160)
        assert record.payload_digest == "sha256:" + hashlib.sha256(long.encode()).hexdigest()
    assert found["<urn:page:11>"].payload == rows[-1][2].encode()
    assert found["<urn:page:9>"].payload == b"" and found["<urn:page:1>"].warc_type == "response"
    assert {r.record_id for r in back.where("warc_type = 'revisit'").collect()} == {"<urn:page:5>", "<urn:page:7>", "<urn:page:>"}
    headers = warc.read_archives(spark, folder, payload=False)
    assert headers.where("payload is not null").isEmpty() and headers.where("record_id = '<urn:page:2>'").count() == 1


def test_damaged_archives_give_their_whole_records(spark, tmp_folder):
    import os
    folder = f"{tmp_folder}/archives"
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(20)], "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages).coalesce(1), folder)
    [name] = [n for n in os.listdir(folder) if n.endswith(".gz")]
    with open(f"{folder}/{name}", "rb") as file:
        whole = file.read()
    with open(f"{folder}/cut.warc.gz", "wb") as file:
        file.write(whole[:len(whole) // 2])
    with open(f"{folder}/odd.warc.gz", "wb") as file:
        file.write(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n") + whole)
    assert 40 < warc.read_archives(spark, folder).count() < 60


def test_urls_with_very_many_segments(spark):
    frame = spark.createDataFrame([("http://a.b" + "/x" * 100_000,), ("http://a.b/" + "/" * 100_000,)], "url string")
    assert [r.verdict for r in url_filter.judge(frame, {"c/": "block"}).collect()] == ["allow", "allow"]
