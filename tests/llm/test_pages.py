"""Main text and URL verdicts of small made-up pages."""

import pytest

from districtlens.llm import html_text, url_filter


def test_text_without_page_furniture(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="ad">Buy this now.</div>
    <article><h2>Bread &amp; butter</h2><p>Flour,   water <b>and</b>&nbsp;salt.<br>Bake it.<p>Short.
    <!-- note --><div class="comments"><p>Nice text!</p></div></article><aside>More</aside>
    <form><label>Mail</label></form><footer>&copy; me</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a>x</a></nav>"), (5, "a < b <p"), (6, "<p>" + "word " * 50000)]
    found = {
        r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    }
    assert found[1].text == "Bread & butter Flour, water and salt. Bake it. Short."
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert found[5].text == "a < b"
    assert found[6].n_chars == 5 * 50000 - 1


def test_pages_without_article_element():
    tree = html_text.train_block_tree()
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(9))
    body = "<p>" + "A long paragraph about rivers and the towns beside them. " * 4 + "</p>"
    assert html_text.main_text(f"<ul>{links}</ul><div>{body}</div>", tree).startswith("A long paragraph")


@pytest.mark.parametrize(
    "part, text",
    [
        ('<svg class="search" viewBox="0 0 9 9"/>', ""),
        ('<svg class="search"><title/><path d="M0 0"/><text>Label</text></svg>', ""),
        ('<svg class="search"><path d="M0 0">', ""),
        ("<math/>", ""),
        ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"),
        ('<object data="film.swf">', ""),
        ("<template>", ""),
        ("<template><p>Hidden</p></template>", ""),
    ],
)
def test_text_after_embedded_elements(part, text):
    page = f"<article><p>The river rises here. {part}</p><p>It ends in the sea.</p><svg></svg><p>So it goes.</p></article>"
    wanted = " ".join(f"The river rises here. {text} It ends in the sea. So it goes.".split())
    assert html_text.main_text(page, html_text.train_block_tree()) == wanted


PARAGRAPH = "The river rises in the hills above the town and runs past the old mill, where bread was baked for a hundred years."


@pytest.mark.parametrize(
    "part, kept",
    [
        (f"<title-bar>Rivers</title-bar><style-guide>Notes</style-guide><p>{PARAGRAPH}</p>", f"Rivers Notes {PARAGRAPH}"),
        (f"<script>let a = 1</script ><p>{PARAGRAPH}</p>", PARAGRAPH),
        (f'<div class="social-story"><h2>Mills</h2><p>{PARAGRAPH}</p></div>', f"Mills {PARAGRAPH}"),
        (f'<div class="related"><p>{PARAGRAPH}</p></div>', PARAGRAPH),
        (f'<p id="share-price">{PARAGRAPH}</p>', PARAGRAPH),
        (f'<div class="post-comments-list"><p>{PARAGRAPH}</p></div>', ""),
        (f'<div class="sponsored-post"><p>{PARAGRAPH}</p></div>', ""),
        ('<div class="share-buttons"><a href="/x">Share</a></div><div class="social"><a href="/y">Follow us</a></div>', ""),
        (
            "<h2>Sources</h2><ol><li><a href='/1'>A short history of mills and bakers along the river</a></li>"
            "<li><a href='/2'>Bread in the hill towns, a survey of old recipes</a></li></ol>",
            "Sources A short history of mills and bakers along the river Bread in the hill towns, a survey of old recipes",
        ),
    ],
)
def test_names_and_links_are_weighed_with_the_text(part, kept):
    page = f"<article><p>{PARAGRAPH}</p>{part}<p>{PARAGRAPH}</p></article>"
    assert html_text.main_text(page, html_text.train_block_tree()) == " ".join(f"{PARAGRAPH} {kept} {PARAGRAPH}".split())


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://WWW.Example.com/en/1?q=/es/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/1#x", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("http://a.com/", "a.com", "/", "com/", "allow"),
        ("http://a.net/es/9", "a.net", "/es/9", "net/es/", "block"),
        ("http://garden.org?x=http://b.com/", "garden.org", "", None, "allow"),
        ("http://acom/", "acom", "/", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    row = url_filter.filter_urls(spark.createDataFrame([(url, "kept")], "url string, host string")).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_model_holds_on_addresses_left_out():
    labelled = url_filter.LABELLED_URLS
    right = 0
    for part in range(5):
        model = url_filter.train_url_model(tuple(x for i, x in enumerate(labelled) if i % 5 != part))
        held_out = labelled[part::5]
        scores = url_filter.score_urls([text for text, _ in held_out], model)
        right += sum((score >= 0.5) == bool(label) for score, (_, label) in zip(scores, held_out, strict=True))
    assert right >= 0.8 * len(labelled)
