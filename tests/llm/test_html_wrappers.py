from blazeline.llm import html_wrappers as hw

# Invented pages of two hosts: one marks its article, one only names its boxes.
MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">One</a></li><li><a href='/b'>Two</a></li></ul></nav>
<div class="ad">Buy {n}</div><article><h1>Title {n}</h1><p>First&nbsp;part &amp; <b>bold</b> {n}.<p>Second<br>line.</p>
{more}<div class="comments"><p>Nice!</p></div></article><aside>More</aside><!-- <p>gone</p> --><footer>&copy; x</footer></body></html>"""
PLAIN = """<body><div class="menu-top"><a href=/>Home</a></div><div id="text-{n}"><p>Body {n} 1 &lt; 2</p></div>
<div><a href=/x>Read this too</a></div><div class="sidebar">Side</div><form><p>Your name</p></form></body>"""


def test_main_text_of_two_layouts(spark):
    rows = [(i, f"https://a.example.com/{i}", MARKED.format(n=i, more="<ul><li>x</li><li>y</li></ul>" * (i % 2))) for i in range(6)]
    rows += [(10 + i, f"http://B.example.com?{i}", PLAIN.format(n=i)) for i in range(3)]
    rows += [(20, None, None), (21, "nohost", ""), (22, "https://a.example.com/z", None), (23, None, "just text"), (23, None, "just text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.url, r.text) for r in hw.extract_text(pages).collect()]
    expected = [(i, rows[i][1], f"Title {i}\nFirst part & bold {i}.\nSecond line." + "\nx\ny" * (i % 2)) for i in range(6)]
    expected += [(10 + i, f"http://B.example.com?{i}", f"Body {i} 1 < 2") for i in range(3)]
    expected += [(20, None, ""), (21, "nohost", ""), (22, "https://a.example.com/z", ""), (23, None, "just text"), (23, None, "just text")]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert hw.extract_text(pages.limit(0)).count() == 0


def test_alignment_makes_groups_optional_and_repeated():
    wrapper = hw.align(hw.fold("htppp"), hw.fold("htpq"))
    assert hw.as_text(wrapper) in ("(h) (t) (p)+ (q)?", "(h) (t) (p)* (p)? (q)?", "(h) (t) (p)+ (q)?")
    assert hw.as_text(hw.fold("habababz")) == "(h) (a b)+ (z)"


def texts(spark, htmls, host="c.example.com"):
    rows = [(i, f"https://{host}/{i}", html) for i, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in hw.extract_text(pages).orderBy("page_id").collect()]


def test_text_repeated_over_a_host_is_template(spark):
    # Invented pages with a notice in plain elements of the article, and copies of one article.
    notice = "<div>We moved to a new office, come and see us.</div><p>All rights reserved.</p>"
    pages = [f"<article><h1>Title {i}</h1><p>Story {i}.</p>{notice}<p>End of {i}.</p></article>" for i in range(12)]
    assert texts(spark, pages) == [f"Title {i}\nStory {i}.\nEnd of {i}." for i in range(12)]
    copies = ["<article><h1>One</h1><p>The same story.</p><p>Its end.</p></article>"] * 12
    assert texts(spark, copies) == ["One\nThe same story.\nIts end."] * 12


def test_each_page_tells_whether_it_marks_its_article(spark):
    pages = ["<article><p>Marked.</p></article><div>Beside it.</div>", '<div class="content"><p>Unmarked.</p></div>']
    assert texts(spark, pages) == ["Marked.", "Unmarked."]


def test_classes_of_elements_around_the_article_do_not_hide_it(spark):
    page = '<html><head><title>T</title></head><body class="single has-sidebar">{}<div class="sidebar">Side</div></body></html>'
    pages = [page.format("<p>Plain text.</p>"), page.format('<div class="with-comments"><article><p>Article.</p></article></div>'),
             '<body><div class="with-comments"><h1>Title</h1><p>Text.</p><div class="comments"><p>Nice!</p></div></div></body>']
    assert texts(spark, pages) == ["Plain text.", "Article.", "Title\nText."]


def test_headings_and_links_of_an_article_stay(spark):
    # Invented articles with the same section headings, a linked sentence and linked sources.
    page = """<title>Tab {n}</title><body><header class="top">Site</header><article class="post">
        <header class="entry-header"><h1>Title {n}</h1></header><h2>Introduction</h2><p>Story {n}.</p><h2>Methods</h2>
        <p>See <a href="/x">the long report on story {n} of the year</a>.</p><h2>Subscribe</h2><p>Get our letter.</p>
        <h2>Sources</h2><ul><li><a href="/s">First source of {n}</a></li><li><a href="/t">Second source of {n}</a></li></ul>
        </article><div><a href="/more">More of {n}</a></div></body>"""
    assert texts(spark, [page.format(n=i) for i in range(12)]) == [
        f"Title {i}\nIntroduction\nStory {i}.\nMethods\nSee the long report on story {i} of the year.\nSources\n"
        f"First source of {i}\nSecond source of {i}" for i in range(12)]


def test_text_is_judged_by_its_place_in_the_wrapper(spark):
    # Invented recipes: a notice closes every page; a third say "Stir well." above the list, a third below it.
    page = "<article><h1>Dish {n}</h1><p>{a}</p><ul><li>Item {n}</li></ul><p>{b}</p><h3>End {n}</h3><p>Printed on paper.</p></article>"
    said = [("Stir well." if i % 3 == 0 else f"Heat {i}.", "Stir well." if i % 3 == 1 else f"Serve {i}.") for i in range(24)]
    got = texts(spark, [page.format(n=i, a=a, b=b) for i, (a, b) in enumerate(said)])
    assert got == [f"Dish {i}\n{a}\nItem {i}\n{b}\nEnd {i}" for i, (a, b) in enumerate(said)]


def test_parts_of_a_host_are_aligned_apart_and_then_together(spark, monkeypatch):
    monkeypatch.setattr(hw, "STREAMS", 2)
    tags = ["h2", "p", "ul", "pre", "table"]
    pages = ["<article>" + "".join(f"<{t}>{t} {i}</{t}>" for k, t in enumerate(tags) if i >> k & 1)
             + "<p>Same notice.</p></article>" for i in range(1, 32)]
    assert texts(spark, pages) == ["\n".join(f"{t} {i}" for k, t in enumerate(tags) if i >> k & 1) for i in range(1, 32)]


def test_every_page_finds_its_places_in_the_wrapper():
    pages = [list("habababz"), list("hz"), list("hppqz"), list("qqh")]
    folded = [hw.fold(p) for p in pages]
    wrapper = folded[0]
    for page in folded[1:]:
        wrapper = hw.align(wrapper, page)
    paths = [path for group, _ in wrapper for path in group]
    for page, fold in zip(pages, folded):
        places = hw.match(wrapper, fold)
        assert [paths[places[slot]] for slot in hw.slot_numbers(fold, page)] == page
