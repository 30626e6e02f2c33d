"""Visibility rules and table layout of pages made up for the test."""

import pytest

from feedrelay.llm.html_text import visible_text


@pytest.mark.parametrize(
    "page, text",
    [
        ("<style>.tab{display:none}</style><div class=tab style='display:block'>a</div><div class=tab>b</div>", "a"),
        ("<style>.tab{display:none!important}</style><div class=tab style='display:block'>a</div>b", "b"),
        ("<style>.m{display:none} #k{display:block}</style><p class=m id=k>a</p><p class=m>b</p>", "a"),
        ("<style>#k{display:block} .m{display:none}</style><p class=m id=k>a</p>", "a"),
        ("<style>p{display:none} .on{display:block}</style><p class=on>a</p><p>b</p>", "a"),
        ("<style>.x{display:none} .y{display:block}</style><p class='y x'>a</p>", "a"),
        ("<style>.y{display:block} .x{display:none}</style><p class='y x'>a</p>b", "b"),
        ("<p style='display:none; display:block'>a</p><p style='display:none!important; display:block'>b</p>", "a"),
        ("<style>[x]{} .s{display:block}</style><p hidden>a</p><p hidden class=s>b</p>", "b"),
        ("<div style='visibility:hidden'>a <b style='visibility:visible'>b</b> c</div>d", "b\nd"),
        ("<style>.v{visibility:hidden} em{visibility:visible}</style><pre class=v>a\n<em>b</em></pre>", "b"),
        ("<div style='display:none'>a<b style='display:block; visibility:visible'>b</b></div>c", "c"),
        ("<STYLE>P{DISPLAY:NONE}</STYLE><p>a</p>b", "b"),
    ],
)
def test_visibility(page, text):
    assert visible_text(page).strip() == text


def test_cells_that_span_columns_and_rows():
    page = """<table><tr><th rowspan=2>name<th colspan=2>size in all<th>end</tr><tr><td>w<td>h<td>e</tr>
    <tr><td>box<td>1<td>22<td>z</tr><tr><td colspan="3">a longer remark<td>y</tr></table>"""
    assert visible_text(page).split("\n") == [
        "name  size in all  end",
        "      w  h         e",
        "box   1  22        z",
        "a longer remark    y",
    ]


@pytest.mark.parametrize("value", ["0", "", "x", "-1", "99999999", "2.5"])
def test_odd_spans(value):
    """Columns in which no cell starts take no room."""
    assert visible_text(f"<table><tr><td colspan='{value}' rowspan='{value}'>a<td>b</tr><tr><td>c</tr></table>").replace("\n", " ").strip() in {"a  b c", "a  b    c"}
