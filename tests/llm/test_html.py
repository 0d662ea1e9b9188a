import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithlink.llm.html_text import render_html, render_page
from tests.llm.corpus import with_conflicting_columns

LAYOUT_CASES = {
    "<h1>A</h1><p>b \n <b>c </b> d<p>e<br>f<div>g</div><div>h</div>": "A\n\nb c d\n\ne\nf\n\ng\nh",
    "<p><b>bold<br><p>next</b> on</p>": "bold\n\nnext on",
    "a<br><br>b</p>c": "a\n\nb\n\nc",
    "x<pre>\n  a\n\n b </pre>y": "x\n\n  a\n\n b\n\ny",
    "1 < 2 &amp;&nbsp;&#233;&copy &bogus; <a title='>'>z": "1 < 2 & é© &bogus; z",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><p>e</ul>f": (
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf"
    ),
    "<ol reversed><li>a<li hidden>x<li value=7>b</ol>": "3. a\n7. b",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>q</blockquote>": "term\n  sense\nnext\n\n  q",
    "<table><caption>T<tr><th>name<th>n<tr><td>漢<td align=right>100<tr><td>b<td align=right>7": (
        "T\nname  n\n漢    100\nb       7"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td colspan=2>wide cell<tr><td>d<br>e<td><td>f</table>": (
        "a  bb  c\n   wide cell\nd      f\ne"
    ),
    "<table>stray<tfoot><td>end<tbody><td>a<table><td>b<td>c</table></table>": (
        "stray\n\na\n\nb  c\nend"
    ),
    "<ol type=a start=26><li>x<li>y<li type=I value=1994>z</ol>": "z. x\naa. y\nMCMXCIV. z",
    "<style>ul {list-style: none} ol {list-style-type: lower-roman}</style><ul><li>x<ol><li>y": (
        "x\ni. y"
    ),
    "a<input value=b><input placeholder=c><input type=submit><input type=hidden value=x>"
    "<input type=password value=xx><input type=checkbox value=x>d": "a b c Submit •• d",
    "<style>p {display:table-row} i {display:table-cell}</style>"
    "x<p><i>long</i> <i>b</i></p> <p>c<i>d</i></p>y": "x\nlong  b\nc     d\ny",
    "<div style='display:table-cell'>a</div><div style='display:table-cell'>b</div>": "a  b",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><meta x><script>if (a < b) '</p>x'</script></head>shown",
    "<!DOCTYPE html><!-- <p>x --><?x?><template><p>x</template><noscript>x</noscript>shown",
    "<p hidden>x<p>shown",
    "<body style='visibility:hidden'>x<p style='visibility:visible'>shown",
    "<ul><li style='color: red; DISPLAY : none'>x</ul>shown",
    "<div style='visibility:hidden'>x <i style='visibility:visible'>shown</i></div>",
    "<details><summary>shown</summary>x<p>x</details><dialog>x</dialog>",
    "<style>.ad, #top {display:none} @media print {p {display:none}}</style>"
    "<i class='big ad'>x</i><i id=top>x</i><p aria-hidden=true>shown",
    "<svg><title>x</title><defs/></svg>shown<!-- never closed <p>x",
    "<style>.on {display:block} .off {display:none}</style><p class='off on'>x<p class=on>shown",
    "<style>.off {display:none !important} #a {display:block}</style>"
    "<p id=a class=off style='display:block'>x<p class=off style='display:block!important'>shown",
    "<style>.tab.open {display:block} .tab {display:none}</style>"
    "<p class=tab>x<p class='open tab'>shown",
    "<style>DIV.ad, p:hover, a p {display:none}</style><div class=ad>x</div><p class=ad>shown",
    "<style media='screen, print'>i {display:none}</style>"
    "<style media='(max-width: 9px)'>b {display:none}</style><i>x</i><b>shown",
    "<template><style>p {display:none}</style></template><p>shown",
    "<style>.open .tab {display:block} .tab {display:none}</style>"
    "<p class=tab>x<div class=open><b><p class=tab>shown</div><p class=tab>x",
    "<style>div>i {display:none}</style><div><i>x</i><b><i>shown",
    "<style>b + i {display:none}</style><b></b> <i>x</i><i>shown",
    "<style>b ~ * {display:none}</style><i>shown</i><b></b><i>x</i><u>x</u>",
    "<style>[data-OFF], i[role='a b'] {display:none}</style>"
    "<b data-off>x</b><i role='a b'>x</i><i role=a>shown",
    "<html class=js><style>.js body.home > i {display:none}</style><body class=home><i>x</i>shown",
    "<style>b {display:none} @media screen and (min-width: 48em) {b {display:inline}"
    " @media (max-width: 900px) {b {display:none}} i {display:none}}</style><i>x</i><b>shown",
    "<style>> b, b >, b > > b, b::after, b:not(b), [a^=b] {display:none}</style><b a=b>shown",
]
TAGS = "a b br button caption dd div h1 li ol option p pre select table tbody td tr ul".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
PATHOLOGICAL_FRAGMENTS = [
    "<div>Z",
    "<table><td>Z",
    "<table>Z<p>",
    "<ul><li>Z",
    "<b><table>Z",
    "<table><td>Z<td>",
    "<ol><li><table><td>Z",
    "<b><b><div></b>Z",
    "Z&#" + "9" * 5000,
    "<b>" + "<i>" * 20 + "<div></b>Z",
    "<style>p " + "div " * 30 + "{display:none}</style><div>Z",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_page(html)["text"] == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_text(html):
    assert render_page(html)["text"] == "shown"


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.just("Z"), max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_visible_text(parts):
    assert render_page("".join(parts))["text"].count("Z") == parts.count("Z")


@pytest.mark.parametrize("unit", PATHOLOGICAL_FRAGMENTS, ids=lambda unit: unit[:12])
def test_pathological_pages_preserve_text_with_bounded_output(unit):
    page = unit * 1000
    text = render_page(page)["text"]
    assert text.count("Z") == 1000 and len(text) < 10 * len(page) + 2**18


@pytest.mark.parametrize(
    "frame", ["<body hidden>", "<html hidden>", "<style>body{display:none}</style>"]
)
def test_hidden_body_renders_empty_text(frame):
    assert render_page(f"{frame}<p>x")["text"] == ""


@pytest.mark.parametrize("opening", ["<font>", "<div>"])
def test_deep_nesting_does_not_affect_visibility_or_layout(opening):
    page = "<style>.x i {display:none}</style><p class=x><b><i>x</i></b><p hidden><b>x</b></p>"
    page += "<ol><li>a<li>b</ol><table><td>long<td>c<tr><td>d<td>e"
    assert (
        render_page(opening * 10_000 + page)["text"] == "1. a\n2. b\n\nlong  c\nd     e"
    )


@pytest.mark.parametrize("cell, column", [("word " * 100, 81), ("w" * 500, 502)])
def test_columns_stay_aligned_with_long_cells(cell, column):
    lines = render_page(f"<table><td>{cell}<td>X<tr><td>a<td>X")["text"].split("\n")
    assert [line.index("X") for line in lines if "X" in line] == [column, column]
    assert "".join(lines).count("w") == cell.count("w")


def test_oversized_table_skips_padding_without_affecting_next_table():
    wide_table = (
        "<table><tr>"
        + "<td>"
        + "w" * 20_000
        + "<td>b"
        + "<tr><td>a<td>b" * 20_000
        + "</table>"
    )
    lines = render_page(wide_table + "<table><td>long<td>c<tr><td>d<td>e")[
        "text"
    ].split("\n")
    assert lines[1:] == ["a  b"] * 20_000 + ["", "long  c", "d     e"]


def shown_plainly(node):
    """Return a generated tree's HTML and expected text lines, using minimal layout rules."""
    if isinstance(node, str):
        return f"<div>{node}</div>", [node]
    tag, children = node
    if tag == "table":
        html = "".join(
            "<tr>" + "".join(f"<td>{cell}" for cell in row) for row in children
        )
        widths = [max(len(row[i]) for row in children) for i in range(2)]
        lines = [f"{a:{widths[0]}}  {b:{widths[1]}}  {c}" for a, b, c in children]
        return f"<table>{html}</table>", lines
    parts = list(map(shown_plainly, children))
    html = "".join(
        f"<li>{inner}</li>" if tag in ("ol", "ul") else inner for inner, _ in parts
    )
    lines = []
    for number, (_, inner) in enumerate(parts, 1):
        marker = {"ol": f"{number}. ", "ul": "- ", "blockquote": "  "}.get(tag, "")
        lines += [
            (" " * len(marker) if i else marker) + line for i, line in enumerate(inner)
        ]
    return f"<{tag}>{html}</{tag.split()[0]}>", [] if "hidden" in tag else lines


WORDS = st.text("abc", min_size=1, max_size=6)
TABLES = st.tuples(
    st.just("table"), st.lists(st.tuples(WORDS, WORDS, WORDS), min_size=1)
)
CONTAINER_TAGS = st.sampled_from(["div", "div hidden", "ol", "ul", "blockquote"])


@settings(max_examples=200, deadline=None)
@given(
    st.recursive(
        WORDS | TABLES,
        lambda inner: st.tuples(CONTAINER_TAGS, st.lists(inner)),
        max_leaves=12,
    )
)
def test_generated_trees_match_reference_renderer(tree):
    html, expected_lines = shown_plainly(tree)
    assert [
        line for line in render_page(html)["text"].split("\n") if line
    ] == expected_lines


def test_render_html_renders_each_row(spark):
    page = "<title> A &amp; B </title><p>text"
    rows = [(page,), (page,), (None,), ("",), ("<p>word " * 150_000,)]
    pages = with_conflicting_columns(spark.createDataFrame(rows, "html string"))
    actual = [
        tuple(row[0]) for row in pages.select(render_html(F.col("html"))).collect()
    ]
    long_text = "\n\n".join(["word"] * 150_000)
    assert actual == [("A & B", "text")] * 2 + [(None, "")] * 2 + [(None, long_text)]
    assert pages.limit(0).select(render_html(F.col("html"))).isEmpty()
