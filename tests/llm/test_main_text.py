import time

from marquee.llm.main_text import main_blocks as texts
from marquee.llm.main_text import main_texts


def test_markup_of_one_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body><nav><ul><li><a href="/x">menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">buy</div>
    <article><header><h1>A &amp; B</h1></header><p><b>bo</b>ld&nbsp; text<br>goes
    on<p>next &lt;p&gt;</p><form>name <input></form><div id='comments'><p>first!</div><aside>more</aside><p>last</article>
    <footer>&copy; all</footer>"""
    assert texts(page) == ["A & B", "bold text goes on", "next <p>", "last"]


def test_odd_markup():
    assert texts("") == texts("<script>never closed") == texts("<p></p>") == []
    assert texts("plain 1 < 2 text") == ["plain 1 < 2 text"]
    assert texts('<p>open <a href="x') == ["open"]
    assert texts("<div><p>a</span></div></div><p>b") == ["a", "b"]
    assert texts("<p>" + '<a "' * 20_000)[:1] == []
    assert texts("<div>" * 3000 + "deep") == ["deep"]


def test_templates_of_a_site_are_removed(spark):
    # Invented pages: their boxes have names that say nothing, and only recurrence gives them away.
    def page(i, box):
        return f"<body><div class=x1><p>Hello from {box}</div><p>Of.<p>Story {i}</p><div><p>own part {i}</div></body>"

    rows = [(i, f"http://a.example/{i}", page(i, "site"), "t") for i in range(6)]
    rows += [(10, "https://b.example/x?q", page(10, "site"), "t"), (11, None, None, "t"), (12, "no url", "", "t"), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    got = sorted((r.page_id, r.url, r.text) for r in main_texts(pages).where("url is not null").collect())
    want = [(i, f"http://a.example/{i}", f"Of.\nStory {i}\nown part {i}") for i in range(6)]
    want += [want[0], (10, "https://b.example/x?q", "Hello from site\nOf.\nStory 10\nown part 10"), (12, "no url", "")]
    assert got == sorted(want)
    assert main_texts(pages).where("url is null").first().text == ""
    assert main_texts(pages.limit(0)).collect() == []


def test_names_of_layouts_and_states_keep_the_article():
    for page in (
        "<div class='layout no-sidebar'><p>story</div>",
        "<div class='content with-sidebar'><article><p>story</article></div>",
        "<article class='post comments-open'><p>story</article>",
        "<div class='sidebar'><main><p>story</main></div>",
    ):
        assert texts(page) == ["story"]
    for name in ("sidebar", "site-footer", "related-posts", "comments_list", "ad-2"):
        assert texts(f"<p>story</p><div class='x {name}'><p>other</div>") == ["story"]


def test_copied_articles_and_parts_that_few_pages_share_stay(spark):
    # Invented pages: one article under six addresses, and a table that six of 200 articles have.
    copy = "<div class=m>menu</div><article><div><p>copied story</div></article>"
    rows = [(i, f"http://a.example/s?from={i}", copy) for i in range(6)]
    table = "<table><tr><td>figures</table>"
    rows += [(10 + i, f"http://b.example/{i}", f"<article><p>story {i}</p>{table * (i < 6)}</article>") for i in range(200)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(6)} == {"copied story"}
    assert got[10] == "story 0\nfigures"


def test_the_main_part_is_the_one_with_the_text():
    story = "<p>A story of some length.</p><p>It goes on for a while.</p><p>Then it ends.</p>" * 3
    want = ["A story of some length.", "It goes on for a while.", "Then it ends."] * 3
    for page in (
        f"<header class='main-header'><p>Site</p></header><div class='content'>{story}</div>",
        f"<div class='main-logo'></div><div class='content'>{story}</div>",
        f"<div>{story}</div><article class='card'><p>Read this too</article>",
        f"<p>short lead</p><div role='main'>{story}</div>",
        f"<p>short lead</p><div class='x main-content'>{story}</div>",
    ):
        assert texts(page) == want
    assert texts("<p>unnamed words before it</p><article><p>one short line</article>") == ["one short line"]


def test_controls_hold_no_text():
    assert texts("<p>one <button>Share</button>two <label for=x>Name</label></p><select><option>a</select><p>three") == ["one two", "three"]
    assert texts("<p>one <button>never closed<p>two") == ["one", "two"]


def test_deep_nesting_takes_linear_time():
    start = time.perf_counter()
    assert texts("<div>" * 100_000 + "<p>deep" + "</section>" * 100_000) == ["deep"]
    assert texts("<section>" + "<div><p>x" * 50_000 + "</section>" * 3)[:2] == ["x", "x"]
    assert time.perf_counter() - start < 20


def test_bytes_that_are_no_text(spark):
    page = spark.sql("select 1L page_id, 'http://a.example/' url, cast(x'3c703e61ff62' as string) html")
    assert main_texts(page).first().text == "a\ufffdb"
