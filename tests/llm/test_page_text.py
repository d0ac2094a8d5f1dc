"""Main text of made-up pages with and without a marked article, and odd pages."""

import random
import time

import pytest

from kwlake.llm.page_text import main_text, split_page, unique_text

ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="ad">'
    '<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>old</p> --><div class="top-ad">Buy</div>'
    '<article><h1>Fish &amp;\n chips</h1><p><b>One &lt;two&gt; a&nbsp;b.<br><p>Three <a title="a>b">four</a>.</p>'
    '<aside>More</aside><form><input>Mail</form><ul><li>five</li></ul><div id="comments"><p>First!</p></div></article>'
    '<div class="cookie-notice">OK?</div><footer>&copy; us</footer></body></html>'
)


def test_article_without_the_rest():
    assert "\n".join(split_page(ARTICLE).article) == "Fish & chips\nOne <two> a b.\nThree four.\nfive"


@pytest.mark.parametrize(
    "page, text",
    [(None, []), ("", []), ("plain", []), ("<article>cut &am", ["cut &am"]), ("<article>a<p>b</arti", ["a", "b"]), ("<article>1 < 2<script>x", ["1 < 2"])],
)
def test_cut_off_pages(page, text):
    assert split_page(page).article == text


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="site has-sidebar"><div class="sidebar">s</div><article>a</article></div>', ["a"]),
        ('<article class="post share-price-news"><p>a</article><article class="comment">b</article>', ["a"]),
        ("<article><p title=it's>a<p>b<p title='c>d'>e</article>", ["a", "b", "e"]),
        ("<article>a<svg/>b<svg><text>no</text></svg><p>c", ["ab", "c"]),
        ('<article><p class="cookie-notice">no<p>a <span class="ad">no<span>no</span></span> b<h2 class="post-header">c</h2></article>', ["a b", "c"]),
        ('<article><p>a <a class=promo>no</p><p>b</p><li class="ad">no<li>c</article>', ["a", "b", "c"]),
        ('<article><span class="ad"><div>no</div>no</span>a</article><p>b', ["a"]),
        ('<aside><article>no</article></aside><article>a</article>', ["a"]),
    ],
)
def test_names_and_loose_markup(page, text):
    assert split_page(page).article == text


@pytest.mark.parametrize("part", ["<title", "<p a='", '<p a="', "<p =", "<svg ", "<!--", "<a b=c", "</", "<script>"])
def test_a_page_that_closes_nothing_is_read_in_one_pass(part):
    start = time.process_time()
    split_page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 2


def test_only_blocks_covered_whole_go():
    assert unique_text(["a b c", "d e", "f"], [1, 2], 2) == "a b c\nd e\nf"
    assert unique_text(["a b c", "d e", "f"], [1, 2, 3], 2) == "a b c\nf"


def test_stories_under_two_addresses_and_quotes_stay(spark):
    story = "a long story that the site shows under two addresses with another menu on each of them"
    quote = "eight words in a row that others quote"
    bodies = [f"<nav>news and sport</nav><p>{story}</p>", f"<nav>shop and help</nav><p>{story}</p>", f"<p>He said {quote} and left.</p>", f"<p>They wrote {quote} too.</p>"]
    pages = spark.createDataFrame([(i, f"http://a.example.com/{i}", body) for i, body in enumerate(bodies)], "page_id long, url string, html string")
    assert {row.page_id: row.text for row in main_text(pages).collect()} == {0: story, 1: story, 2: f"He said {quote} and left.", 3: f"They wrote {quote} too."}


def test_runs_repeated_on_a_host_are_boilerplate(spark):
    banner = "we use small files to make this site work better for you"
    page = lambda body: f"<html><body><div>{banner}</div><div>{body}</div></body></html>"
    rows = [(i, f"http://a.example.com/{i}", page(f"s{i} is a unique story about t{i}")) for i in range(30)]
    rows += [(50, "http://b.example.com/", page("only page of its host"))]
    rows += [(60, "http://a.example.com/same", page("s1 is a unique story about t1")), (61, None, ARTICLE), (62, "x", None), (None, "x", "")]
    rows += rows[-2:]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' text", "1 host")
    found = main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {row.page_id: row.text for row in found}
    assert all(texts[i] == f"s{i} is a unique story about t{i}" for i in range(30))
    assert texts[50] == f"{banner}\nonly page of its host"
    # The same page under another address is no evidence against it.
    assert texts[60] == texts[1]
    assert texts[61].startswith("Fish") and texts[62] == "" and texts[None] == ""
    assert all(row.n_chars == len(row.text) for row in found)
    assert main_text(pages.limit(0)).count() == 0


def _texts(spark, articles, host="a"):
    rows = [(i, f"http://{host}.example.com/{i}", "<nav>menu</nav><article>" + "".join(f"<p>{block}</p>" for block in blocks) + "</article>") for i, blocks in enumerate(articles)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [row.text.split("\n") for row in main_text(pages).orderBy("page_id").collect()]


def test_notices_inside_articles_go_and_quotes_stay(spark):
    notice, quote = "sign up for our letter to get all the news every morning", "he said that nobody had told the board of this before"
    story = lambda i: [f"story {i} begins with a block of its own about t{i}", f"it goes on with more words about t{i} and ends here or there, as stories do that have some length"]
    articles = [[story(i)[0], notice, "Share", story(i)[1]] + [quote] * (i < 5) + [notice, "Follow us"] for i in range(12)]
    assert _texts(spark, articles + [["In brief", notice]]) == [[story(i)[0], "Share", story(i)[1]] + [quote] * (i < 5) for i in range(12)] + [["In brief"]]
    # Four articles are too few to tell, and copies of an article add nothing.
    assert _texts(spark, articles[:4] * 3) == articles[:4] * 3


def test_versions_of_one_story_stay_whole(spark):
    story = [f"block {i} of the story that the site keeps changing a little" for i in range(6)]
    versions = [story[: i % 6] + [f"at {i} o'clock this was new"] + story[i % 6 :] for i in range(12)]
    assert _texts(spark, versions) == versions


def test_notices_equal_those_of_comparing_all_blocks(spark):
    rng = random.Random(5)
    blocks = [" ".join(rng.choices("abc", k=rng.choice((1, 3, 8, 12)))) for _ in range(12)]
    articles = [[rng.choice(blocks) if rng.random() < 0.7 else " ".join(rng.choices("defghijk", k=12)) for _ in range(rng.randint(1, 14))] for _ in range(40)]
    articles += [[*article, blocks[0], "a b c a b c a b c"] for article in articles[:30]]

    def runs(article):
        for i in range(len(article)):
            first, last = i, i + 1
            while len(" ".join(article[first:last]).split()) < 8 and (first, last) != (0, len(article)):
                first, last = (first, last + 1) if last < len(article) else (first - 1, last)
            yield " ".join(article[first:last])

    def lesser(article):
        common_words = sum(len(block.split()) for block, run in zip(article, runs(article)) if run in common)
        return 2 * common_words < len(" ".join(article).split())

    different = set(map(tuple, articles))
    having = {run: [article for article in different if run in runs(article)] for article in different for run in runs(article)}
    common = {run for run, found in having.items() if len(found) >= 5 and 2 * len(found) > len(different)}
    notices = {run for run in common if 2 * sum(map(lesser, having[run])) > len(having[run])}
    expected = [[block for block, run in zip(article, runs(article)) if run not in notices] for article in articles]
    assert expected != articles
    assert _texts(spark, articles) == expected
