"""Main text of pages against texts worked out by hand. All pages are made up for the tests."""

import pytest

from tradeledger.llm import page_text


def _text(html):
    return "\n\n".join(page_text.page_blocks(html)[2])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><h1>A&amp;B</h1><p><b>one<br>two <br><p> three\n\tfour&nbsp;five </article>", "A&B\n\none two\n\nthree four five"),
        ('<nav>menu</nav><script>var t="</p>";</script><main>kept<aside>side</aside> too</main><footer>end</footer>', "kept\n\ntoo"),
        ("<title>t</title><p>a < b <!-- c --> d</p><form>mail <input></form>", "a < b d"),
        ('<form><article><header><h2>h</h2></header>x</article>send</form><div id="comments"><p>no</p></div>', "h\n\nx"),
        ('<p>buy <span class="ad">now <span>or</span> never</span>less', "buy less"),
        ("<ul><li><a href=/1>a</a><li><a href=/2>b</a><li><a href=/3>c</a></ul><p><a href=/4>see</a> this", "see this"),
        ('<div class="x" title="a > b">x</div></div></p>y<a title="cut off', "x\n\ny"),
        ("plain &copy text", "plain © text"),
        ("", ""),
        ("<p></p> \n", ""),
    ],
)
def test_blocks_of_a_page(html, text):
    assert _text(html) == text


def test_deep_and_long_pages_are_read_whole():
    assert _text("<div>" * 20_000 + "deep") == "deep"
    assert len(page_text.page_blocks("<p>word" * 20_000)[2]) == 20_000
    assert _text("<a " * 50_000) == ""


def test_nodes_are_aligned_by_the_largest_ordered_match():
    reference = "-1 page\n0 div\n1 p\n1 h2\n0 ul"
    assert page_text.aligned_nodes(reference, reference) == [0, 1, 2, 3, 4]
    # The list comes first here; matching the larger division keeps more nodes.
    assert page_text.aligned_nodes(reference, "-1 page\n0 ul\n0 div\n2 p\n2 pre") == [0, 0, 1, 2, 1]


def test_constant_texts_of_a_host_are_template(spark):
    def page(i, host="a.example"):
        return (i, f"http://{host}/{i}", f"<div>Our shop</div><div class=text><p>story {i} of many<p>Read on{i % 2}<p>Call us</div>", "own", "own")

    pages = [page(i) for i in range(1, 9)]
    copies = [(20 + i, "http://b.example/x", "<p>the same story<p>every time", "own", "own") for i in range(9)]
    odd = [(40, None, None, None, None), (41, "no url", "", "", ""), (None, "http://A.example:80/", "<p>x", "own", "own")]
    schema = "page_id long, url string, html string, main_text string, host string"
    result = page_text.main_texts(spark.createDataFrame(pages + copies + odd + odd, schema))
    assert result.columns == ["page_id", "url", "host", "main_text"]
    found = sorted((r.page_id or -1, r.main_text) for r in result.collect())
    expected = [(i, f"story {i} of many\n\nRead on{i % 2}") for i in range(1, 9)]
    expected += [(20 + i, "the same story\n\nevery time") for i in range(9)]
    expected += [(40, ""), (41, ""), (-1, "x")] * 2
    assert found == sorted(expected)
    assert page_text.main_texts(spark.createDataFrame([], schema)).count() == 0
