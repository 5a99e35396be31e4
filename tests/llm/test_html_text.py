"""Rendering of made-up pages."""

import re
import time

import pytest

from logsieve.llm.html_text import render_pages, visible_text


@pytest.mark.parametrize(("page", "text"), [
    ("<p>One<p>Two &amp; <b>three</b>", "One\n\nTwo & three"),
    ("<div>a</div><div>b<br>c</div>d", "a\nb\nc\nd"),
    ("<ul><li>x<li>y<ol start=3><li>i<li>ii</ol></ul>z", "- x\n- y\n  3. i\n  4. ii\n\nz"),
    ("<table><tr><th>name<th>n<tr><td>apple<td>10<tr><td>fig<td>2</table>", "name   n\napple  10\nfig    2"),
    ("<table><tr><td colspan=2>a<td>b<tr><td>1<td>2<td>3</table>", "a     b\n1  2  3"),
    ("<head><title>t</title></head><body>seen<script>if (a<b) '</p>'</script><style>p{}</style>", "seen"),
    ("<html><head><title>t</title><p>Hello</html>", "Hello"),
    ("<head>\n<meta charset=utf-8><title>t</title>\n<style>p{}</style> Hello <b>you</b>", "Hello you"),
    ("<head><title>t</title><img src=x>a</head>b", "ab"),
    ("<head><head><html><p>a", "a"),
    ("so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mrow><mi>a</mi><mo>+</mo><mi>b</mi></mrow></mfrac></math>.", "so x=1/(a+b)."),
    ("<math><semantics><mi>y</mi><annotation encoding='x'>\\y</annotation></semantics></math>", "y"),
    ("<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>2</mn></mtd></mtr></mtable></math>", "1 2"),
    ("<svg viewBox='0 0 9 9'><title>t</title><g>no<text x=1>Cost</text><text>in <tspan>EUR</tspan></text></g></svg>!", "Cost in EUR !"),
    ("<svg><text display='none'>a</text><defs><text>b</text></defs><foreignObject><div>c</div></foreignObject></svg>", "c"),
    ("a<svg/>b<math />c<svg><path d='M0'/><style/><text>d</text></svg>", "abc d"),
    ("<svg width=5/><text>a</text></svg>", "a"), ("<svg><path><p>a", "a"),
    ("<tr><td>x</td><td>y</td></tr>z", "x\ny\nz"),
    ("a<span hidden>b</span><i style='display: none'>c<b>d</b></i><i data-x='hidden'>e</i>", "ae"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("a <!-- no --> b <!-- never closed", "a b"),
    ("1 < 2 and <b title='>'>3</b> > 2</i>", "1 < 2 and 3 > 2"),
    ("<b><p>x</b>y</p></div>z", "xy\n\nz"),
    ("<a href=\"unclosed>text</a> more", "text more"),
    ("<p>a<table><tr><td>b</td></tr></table>c", "a\n\nb\n\nc"),
    ("a<!-->b<p>c", "ab\n\nc"), ("a<!--->b<!---->c<!-- > -->d", "abcd"), ("a>b<!-- c", "a>b"), ("a<!-- b > c", "a"),
    ("<a title=it's>x</a><p>don't</p>z", "x\n\ndon't\n\nz"),
    ('<a href="x"">one</a> two <a href="y"">three</a> four', "one two three four"), ("<a b= 'x>y' c=>z</a>", "z"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
    ("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e<tbody><tr><td>f<td>g<td>h</table>", "a  b    c\nd       e\nf  g  h"),
    (f"<table><tr><td>{'word ' * 12}<td>b<tr><td>c<td>d</table>", f"{'word ' * 7}word  b\n{'word ' * 3}word\n{'c':39}  d"),
    ("", ""), ("plain", "plain"), ("<", "<"), ("<td>lost cell", "lost cell"),
])
def test_pages(page, text):
    assert visible_text(page) == text


def test_nothing_visible_is_lost():
    """Text between a table's tags but outside its cells stands before the table, as in browsers."""
    page = "".join(f"<{t}>w{i} " for i, t in enumerate(("div p ul li table tr td b ol li i dl dt dd th tr p blockquote h1 section " * 5).split()))
    assert sorted(re.findall(r"w\d+", visible_text(page))) == sorted(re.findall(r"w\d+", page))


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20_000 + "x") == "x"
    assert visible_text("<b>" * 20_000 + "x") == "x"
    assert len(visible_text("<p>" + "word " * 200_000).split()) == 200_000
    assert visible_text('<a "' * 20_000).startswith("<a")


@pytest.mark.parametrize("pattern", ["<b></i>", "<b></div>", "<b><div></b>", "<div><li>x", "<i><td></td>", "<b><p></b>", '<a "', "<table><td><b></p>"])
def test_time_grows_with_the_page_alone(pattern):
    """Made-up pages of tags that are never closed, beside end tags that close nothing."""
    took = []
    for n in (10_000, 40_000):
        start = time.process_time()
        visible_text(pattern * n)
        took.append(time.process_time() - start)
    assert took[1] < 10 * max(took[0], 0.05)


def test_table_of_pages(spark):
    rows = [("<p>a", 1, "t"), (None, None, None), ("", 2, "u")]
    out = render_pages(spark.createDataFrame(rows, "html string, page_id long, text string")).collect()
    assert [(r.page.page_id, r.page.text, r.text) for r in out] == [(1, "t", "a"), (None, None, None), (2, "u", "")]
