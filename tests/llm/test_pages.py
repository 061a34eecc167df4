"""Main texts of web pages, compared with the texts that invented pages were made of."""

import html
import random
import re

import pytest

from tests.conftest import data_dir
from tests.llm.test_texts import prose
from tidings.llm import queries
from tidings.llm.markup import align, article_blocks, merge, parse, read_tree, write_tree
from tidings.llm.page_text import extract_articles, main_text


def article(source):
    return main_text(source, None, None)


def test_pages_of_one_kind(spark):
    """The given pages hold their article in one element with known inline markup."""
    root = data_dir("sf0.01")
    want = {}
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        inner = re.search(r"(?s)<article>(.*)</article>", r.html)[1]
        text = html.unescape(re.sub(r"</?b>", "", re.sub(r"<br>|</?(p|h1|ul|li|div)>", " ", inner)))
        want[r.page_id] = " ".join(text.split())
    got = {r.page_id: r for r in queries.page_articles(spark, root).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize(
    "source, want",
    [
        ("", ""),
        ("just text &amp; <b>bo</b>ld", "just text & bold"),
        ("<p>one<p>two<br>three&nbsp;four</p>", "one two three four"),
        ("<nav><p>menu</nav><main><header><h1>Title</h1></header><p>body<aside>note</aside></main><footer>end</footer>", "Title body"),
        ("<header>top</header><div id='content'><p>a &lt;b&gt; c</p></div><div class='site-footer'>end", "a <b> c"),
        ("<article><h1>T</h1><script>var t='</p><p>no'</script><p>yes<!-- <p>no</p> --></p><form>mail <input></form></article>", "T yes"),
        ("<article>story<section id=comments><article>reader</article></section></article><article class=comment>me too</article>", "story"),
        ("<body class='has-sidebar'><div class='sidebar-left'>x</div><div class='post ad-free'>text</div>", "text"),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>", "one two a b c"),
        ("<article>2 < 3 and <3 hearts</article>", "2 < 3 and <3 hearts"),
        ("<style>p{}</style><p hidden>gone</p><p style='display: none'>gone</p>left", "left"),
        ("<div>" * 3000 + "deep<nav>menu<div>more</div></nav>" + "</div>" * 3000 + "end", "deep end"),
        ("<script>never closed <p>x", ""),
    ],
)
def test_markup(source, want):
    assert article(source) == want


def test_trees_align_in_order():
    one, other = (parse(s).root for s in ("<div class=a><p>x</div><ul><li>y</ul>", "<div class=b><h2>t</h2><p>x</div><section>n</section><ul><li>y</ul>"))
    one, other = read_tree(write_tree(one)), read_tree(write_tree(other))
    assert sorted((a.tag, b.tag) for a, b in align(one, other)) == [("div", "div"), ("li", "li"), ("p", "p"), ("page", "page"), ("ul", "ul")]
    merge(one, other)
    assert [c.tag for c in one.children] == ["div", "section", "ul"] and [c.tag for c in one.children[0].children] == ["h2", "p"]
    assert article_blocks(parse("<p>x"))[1] is False


def test_template_of_a_host_without_known_names(spark):
    """Constant texts and menus are found by comparing pages; equal stories on many pages stay."""
    rng = random.Random(6)
    pages, want = [], {}

    def add(host, title, body, extra=""):
        i = len(pages)
        links = " ".join(f"<a href='/{w}'>{w}</a>" for w in prose(i, 5).split())
        pages.append((i, f"http://{host}/{i}", f"<div>Daily Paper</div><div>{links}</div>{extra}<div><h2>{title}</h2><p>{body}</p><p>Write to us!</p></div><div>(c) Paper</div>"))
        want[i] = f"{title} {body}"

    for i in range(40):
        add("paper.example", prose(100 + i, 4), prose(200 + i, rng.randint(30, 90)), "<section>weather: " + prose(i, 2) + "</section>" if i % 3 else "")
        if i % 3:
            want[len(pages) - 1] = "weather: " + prose(i, 2) + " " + want[len(pages) - 1]
    for _ in range(60):
        add("paper.example", "Same title", prose(999, 50))
    pages += [(900, None, None), (901, "http://paper.example/", ""), (902, "", "<p>alone</p>"), (0, pages[0][1], pages[0][2])]
    want |= {900: "", 901: "", 902: "alone"}
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id bigint, url string, html string, host string, text int")
    got = extract_articles(table).collect()
    assert len(got) == len(pages)
    assert {r.page_id: r.text for r in got} == want
    assert extract_articles(table.limit(0)).count() == 0
