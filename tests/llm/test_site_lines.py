from collections import Counter

from pyspark.sql import functions as F

from replaywatch.llm import site_lines as s


def test_frequent_lines_go_and_pages_keep_everything_else(spark):
    rows = [(i, f"first {i}\n menu \n\nbody text of page {i} " + "long " * 5, "big") for i in range(40)]
    rows += [(100 + i, f"rare {i}\nseen on few pages" + ("\nslogan" if i < 4 else ""), "small") for i in range(6)]
    rows += [(200, "menu\nkept: no host", None), (201, None, "big"), (202, "", "big"), (203, "menu", "big")]
    schema = "doc_id long, text string, source string, site int, frequent int, lines int"
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], schema)
    out = s.drop_boilerplate(docs)
    assert out.schema.names == docs.schema.names
    got = {r.doc_id: r.text for r in out.collect()}

    pages = Counter(r[2] for r in rows)
    lines = Counter((host, line.strip()) for _, text, host in rows if text for line in set(text.split("\n")))
    for doc_id, text, host in rows:
        expected = text
        if text and host:
            expected = "\n".join(x for x in text.split("\n") if not x.strip() or not (
                lines[host, x.strip()] > 0.1 * pages[host] + 1.5))
        assert got[doc_id] == expected
    assert "menu" not in got[3] and got[203] == ""
    assert s.drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_keep_their_own_lines_and_lose_boilerplate(spark):
    story = "once upon a time\nthere was a page\nthat was copied"
    rows = [(i, f"menu\nnotice\npage {i}", "host") for i in range(30)]
    rows += [(100 + i, f"menu\nnotice\n{story}", "host") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in s.drop_boilerplate(docs).collect()}
    assert got == {i: f"page {i}" if i < 100 else story for i, *_ in rows}


def test_small_host_loses_its_boilerplate(spark):
    docs = spark.createDataFrame([(i, f"menu\npage {i}\nnotice", "small") for i in range(3)] + [(3, "menu\nalone", "single")],
                                 "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in s.drop_boilerplate(docs).collect()} == {
        0: "page 0", 1: "page 1", 2: "page 2", 3: "menu\nalone"}


def test_text_shared_by_two_pages_of_a_small_host_stays(spark):
    docs = spark.createDataFrame([(i, f"menu\npage {i}" + ("\nquoted twice" if i < 2 else ""), "small") for i in range(18)],
                                 "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in s.drop_boilerplate(docs).collect()} == {
        i: f"page {i}" + ("\nquoted twice" if i < 2 else "") for i in range(18)}


def test_visible_lines(spark):
    html = "<html><script>var t='</p>';</script><!-- x --><nav><a href='/a'>Home</a></nav><p>One <b>bold</b> line</p></html>"
    text = spark.range(1).select(s.visible_lines(F.lit(html))).first()[0]
    assert text.strip().split("\n") == ["Home", "One bold line"]
