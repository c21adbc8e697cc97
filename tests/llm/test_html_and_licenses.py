import pytest
from pyspark.sql import functions as F

from reviewlens.llm.html_text import extract_text, page_text
from reviewlens.llm.license_scan import scan_licenses

PAGES = [
    ("<title>t</title><p>One<p>two  <b>bold</b>\n x<br>next", "One\n\ntwo bold x\nnext"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>end", "- a\n- b\n\n  1. c\n\nend"),
    ("<table><tr><th>Name<th>Age<tr><td>Ann<td>7<tr><td>Bartholomew<td>12</table>",
     "Name         Age\nAnn          7\nBartholomew  12"),
    ("a<script>var x='<p>no</p>'</script><div hidden>no</div><span style='display: none'>no</span>b", "ab"),
    ("<pre>\n x\n   y</pre>&lt;z&gt; &amp;amp;", " x\n   y\n\n<z> &amp;"),
    ("<div>a<div>b</div>c</div></p></x>d", "a\nb\nc\nd"),
    ("x < y and <!-- no --> z <", "x < y and z <"),
    (None, ""), ("", ""), ("<div>" * 5000 + "deep", "deep"), ("<td>loose</td> cell", "loose cell"),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_layout(page, text):
    assert page_text(page) == text


def test_pages_table(spark):
    pages = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAGES)], "page_id long, html string")
    got = extract_text(pages.withColumn("text", F.lit(1)))
    assert {r.page_id: r.text for r in got.collect()} == {i: t for i, (_, t) in enumerate(PAGES)}
    assert extract_text(pages.limit(0)).count() == 0


def test_license_notices(spark):
    rows = [(1, "é Intro.\nLicensed under the Apache License, Version 2.0. More."), (2, "No notice under the sun."),
            (3, "released under The famous MIT license\nReleased under the MIT License."), (4, None), (5, ""),
            (6, "This work is licensed under the GNU Public License, version 3.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("notices", F.lit(1))
    found = {r.doc_id: r.notices for r in scan_licenses(docs).collect()}
    assert {i: [n.license for n in ns] for i, ns in found.items()} == {
        1: ["Apache-2.0"], 2: [], 3: ["MIT", "MIT"], 4: [], 5: [], 6: ["GPL-3.0-only"]}
    first = found[1][0]
    assert first.coverage == 1
    assert rows[0][1].encode()[first.start:first.end].decode() == "Licensed under the Apache License, Version 2.0"
    assert scan_licenses(docs.limit(0)).count() == 0
