import random
from functools import reduce

from starforge.llm.html_text import WIDE, align, blocks, extract, main_text, slots, stream


def page(title, body, menu=3, extra=""):
    links = "".join(f'<li><a href="/{i}">item {i}</a>' for i in range(menu))
    return (f"<!DOCTYPE html><html><head><title>{title}</title><script>var t='<p>no</p>';</script></head><body><nav><ul>{links}</ul></nav>"
            f'<div class="ad">Buy <b>now</b></div>{extra}<article><h1>{title}</h1>{body}</article><footer>&copy; someone</footer></body></html>')


def text(html):
    return main_text(html, *map(frozenset, slots(stream(html))))


def test_text_of_single_pages():
    assert text(page("A &amp; B", "<p>one <i>t</i>wo\n three<br>four<p>fi&eacute;ve</p><!-- <p>x</p> --><ul><li>a<li>b</ul>")) == "A & B\none two three four\nfiéve\na\nb"
    assert text("") == text("<div") == text("<p></p>") == ""
    assert text("plain &lt;words&gt; 1 < 2") == "plain <words> 1 < 2"
    assert text("<article><p>kept</p><section id='comments'><p>I agree</p></section><form>x</form></article>") == "kept"
    assert text('<article><p title="a > b">cut &amp') == "cut &"
    assert text("<div>" * 3000 + "deep") == "deep"
    assert text("<x.y>one</x></x.y></x.y>two") == "one\ntwo"
    assert text("<div>" * 50_000 + "x</p>" * 50_000) == "\n".join("x" * 50_000)
    assert text("<p>" + "<b " * 20_000) == ""


def test_elements_named_like_raw_ones_keep_what_follows():
    assert text("<article><svg-icon name='a'></svg-icon><p>one</p><template-card>two</template-card></article>") == "one\ntwo"
    assert text('<article><svg/><p>one</p><svg class="a>b" /><p>two</p><svg><title>no</title></svg></article>') == "one\ntwo"
    assert text("<article><p>one</p><SCRIPT\nsrc=a>no</SCRIPT ><style>no</style>") == "one"


def test_class_names_of_the_layout_keep_the_article():
    for html in ('<html class="no-search"><body class="no-sidebar"><article>one</article>', '<main class="with-sidebar"><p>one</p></main>',
                 '<article class="post tag-social"><p>one</p></article>', '<body class="header-fixed"><p>one</p><div class="sidebar">two</div>',
                 '<div class="sidebar-right"><div><main>one</main></div><div class="sidebar">two</div></div>'):
        assert text(html) == "one"
    assert text('<main><h1>one</h1><div class="has-sidebar"><article>two</article></div></main>') == "one\ntwo"
    comments = '<div id="comments"><ol><li class="comment"><article>I agree</article></li></ol></div>'
    assert text(f"<main><article>one</article>{comments}</main>") == "one"
    assert text(f'<div class="sidebar-wrap"><main><article>one</article>{comments}</main></div>') == "one"


def test_wrappers_have_repeated_and_optional_groups():
    whole = align(stream(page("A", "<p>x</p>")), stream(page("B", "<p>x</p><p>y</p>", 1, "<aside>z</aside>")))

    def shown(element):
        inside = " ".join(map(shown, element[2]))
        return element[0] + (f"({inside})" if inside else "") + element[1].replace("#", "")

    assert shown(whole) == "(html(head(title) body(nav(ul(li+)) div.ad aside? article(h1 p+) footer)))"
    assert shown(stream("<div>" + "<h2>a</h2><p>b</p>" * 50 + "</div>")) == "(div(h2+ p+))"
    assert shown(stream("<div><p>b</p></div>" + "<div><h2>a</h2><p>b</p></div>" * 50)) == "(div(h2? p)+)"


def test_wrappers_of_varied_articles_stay_small():
    rng = random.Random(4)
    tags = ["p", "h2", "ul", "pre", "table", "blockquote"]
    pages = [stream(page("A", "".join(f"<{t}>x</{t}>" for t in rng.choices(tags, k=rng.randint(5, 60))))) for _ in range(300)]
    whole = reduce(align, pages)
    article = next(e for e in whole[2][0][2][1][2] if e[0] == "article")
    assert len(article[2]) <= WIDE
    assert set(slots(whole)[0]) == {path for each in pages for path in slots(each)[0]}


def test_extraction_of_a_table(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(200):
        parts = [f"paragraph {rng.random()}" for _ in range(rng.randint(0, 6))]
        html = page(f"title {i}", "".join(f"<p>{p}</p>" for p in parts), rng.randint(0, 5), "<aside>tip</aside>" * (i % 2))
        rows.append((i, f"https://{'big' if i % 3 else i}.example/{i}", html))
        want[i] = "\n".join([f"title {i}", *parts])
    rows += [(300, None, None), (301, "not a url", ""), (302, None, "<p>alone</p>"), (302, None, "<p>alone</p>")]
    want |= {300: "", 301: "", 302: "alone"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "1 AS text")
    got = extract(pages.repartition(5)).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want
    assert extract(pages.limit(0)).count() == 0


def test_texts_that_a_hosts_pages_share_are_no_main_text(spark):
    links = '<div class="box7"><a>Home</a><p>Prices</p></div>'
    rows = [(i, "https://shop.example/a", f"<main>{links}<p>story {i}</p><p>{'more ' * i}</p></main>") for i in range(1, 9)]
    rows += [(20 + i, "https://copies.example/a", f"<div class='box{i}'>{'buy ' * i}</div><article><h1>one</h1><p>the same story</p></article>") for i in range(9)]
    rows += [(40 + i, "https://two.example/a", f"<main>{links}<p>story {i}</p></main>") for i in range(2)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert all(got[i] == f"story {i}\n{' '.join(['more'] * i)}" for i in range(1, 9))
    assert all(got[20 + i] == "one\nthe same story" for i in range(9))
    assert got[40] == "Home\nPrices\nstory 0"


def test_blocks_keep_paths():
    assert [(p, t) for p, t in blocks("<div id=a1>x<p>y</div>z") if t] == [(("div.a",), "x"), (("div.a", "p"), "y"), ((), "z")]


def test_headings_that_a_hosts_pages_share_stay_with_its_articles(spark):
    body = "<h2 class='header'>Ingredients</h2><p>flour {0}</p><h2>Method</h2><p>step {0} takes longer than any other</p><p>Stir well.</p>"
    notice = "<div class='q7'>We bake cakes for you</div><div class='q8'><p>Call us</p></div>"
    rows = [(i, "https://cakes.example/a", f"<body>{notice}<article><h1>Recipe {i}</h1>{body.format(i)}</article></body>") for i in range(8)]
    rows += [(20 + i, "https://plain.example/a", f"<body>{notice}<div class='q9'><h1>Recipe {i}</h1>{body.format(i)}</div></body>") for i in range(8)]
    alone = [(40, "https://alone.example/a", rows[8][2])]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows + alone, "page_id long, url string, html string").repartition(3)).collect()}
    want = lambda i: f"Recipe {i}\nIngredients\nflour {i}\nMethod\nstep {i} takes longer than any other\nStir well."
    assert all(got[i] == got[20 + i] == want(i) for i in range(8))
    assert got[40] == f"We bake cakes for you\nCall us\n{want(0)}"  # no other page tells that the notices are shared
