"""Main-text extraction from pages whose layouts and texts are made up for the tests."""

import pytest

from churnwise.llm import main_text
from churnwise.llm.block_labeller import train_labeller
from churnwise.llm.main_text import main_texts, page_texts
from churnwise.llm.page_blocks import page_blocks

STORY = ["A river in winter", "The water was low & slow. It had not rained since March.", "People walked across the stones.", "In spring it rose again."]
BODY = f"<h1>{STORY[0]}</h1><p>{STORY[1].replace('&', '&amp;')}<p>{STORY[2][:10]}<b>{STORY[2][10:]}</b></p><p>{STORY[3]}</p>"
AROUND = [
    ("<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>", "<footer>All rights reserved</footer>"),
    ("<header class='site-header'><div class=logo>Daily</div></header>", "<aside class='sidebar'><h3>Latest</h3><ul><li><a>More rivers</a></li></ul></aside>"),
    ("<div class='cookie-notice'>We use cookies.</div>", "<section id='comments'><p>I liked this walk by the river very much.</p><p>Me too.</p></section>"),
    ("<script>var a = '<p>no</p>';</script><div class='ad'>Buy stones</div>", "<form class='newsletter'><label>Subscribe to our letter</label></form><style>p{}</style>"),
]


@pytest.fixture(scope="module")
def model():
    return train_labeller(STORY * 5 + ["some other words to fill the pages with, as many as it takes to be a text"])


@pytest.mark.parametrize(("before", "after"), AROUND)
@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main><div class='post-content'>{}</div></main>"])
def test_only_the_article_stays(model, before, after, frame):
    assert main_texts(model, [f"<html><body>{before}{frame.format(BODY)}{after}</body></html>"]) == [" ".join(STORY)]


def test_blocks_of_broken_pages():
    assert [block.text for block in page_blocks("a<b>b</i> c<br>d<div>&lt;e&gt;<!-- x --><p>f<p> g  h")] == ["ab c d", "<e>", "f", "g h"]
    assert page_blocks("") == page_blocks("<p></p><script>x") == []


def test_only_raw_elements_hide_text():
    page = """<p>one <svg class="icon"/> two</p><title-bar>three</title-bar><p>four <svg a="/"><text>no</text></svg>five<svg/></p><svg
    />six"""
    assert [block.text for block in page_blocks(page)] == ["one two", "three", "four five", "six"]


def test_long_pages_are_learned_from(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(main_text, "train_labeller", learned.extend)
    pages = [(1, f"<script>{'x' * 60_000}</script><p>first</p><p>{'word ' * 12_000}</p><p>last</p>"), (2, " "), (3, None)]
    main_text.fit_labeller(spark.createDataFrame(pages, "page_id bigint, html string"))
    assert learned[0] == "first" and len("".join(learned)) == 50_000


def test_every_page_has_a_row(spark, tmp_dir):
    rows = [(1, "u", f"<article>{BODY}</article>"), (2, None, None), (2, "v", ""), (None, "w", "<p")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_dir}/pages.parquet")
    found = page_texts(spark, tmp_dir).collect()
    assert len(found) == 4 and all(row.n_chars == len(row.text) for row in found)
