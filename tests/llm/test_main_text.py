"""Main text of small made-up pages, and minimum cuts against a search through all labellings."""

import itertools
import random

import pytest

from eventlake.llm.main_text import extract_main_text, main_text, smallest_cut

PROSE = "The river bends twice before it meets the old town, where boats still wait for the tide."


def test_cuts_are_the_smallest():
    rng = random.Random(2)
    for _ in range(800):
        n = rng.randint(1, 8)
        surplus = [rng.randint(-6, 6) for _ in range(n)]
        links = [(a, b, rng.randint(1, 4)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4]

        def cost(kept):
            ends = sum(x if x > 0 and not k else -x if x < 0 and k else 0 for x, k in zip(surplus, kept, strict=True))
            return ends + sum(w for a, b, w in links if kept[a] != kept[b])

        assert cost(smallest_cut(surplus, links)) == min(map(cost, itertools.product((False, True), repeat=n)))


@pytest.mark.parametrize(("html", "text"), [
    (f"<nav><a href=/>Home</a></nav><article><h1>Tides &amp; towns</h1><p>{PROSE}<p>Yes.</p></article><footer>&copy; Us</footer>",
     f"Tides & towns\n{PROSE}\nYes."),
    # An article within a form, with an advert, a sidebar and a form of its own; comments are marked up as articles.
    (f"<body class='has-sidebar'><form><article><header><h1>Tides</h1></header><div class=ad-slot>{PROSE}</div><p>{PROSE}</p><aside>More"
     f"</aside><form><label>Mail</label></form></article><div id=comments><article><p>{PROSE}</p></article></div></form>", f"Tides\n{PROSE}"),
    # No element names the article: links and length tell, and a short line stays with its neighbours.
    (f"<div><a href=a>News</a> <a href=b>Shop</a></div><div><p>{PROSE}</p><p>Yes</p><p>{PROSE}</p></div>", f"{PROSE}\nYes\n{PROSE}"),
    ("<div class='cookie-notice'>We use cookies to make this site better for you and for us.</div><p>Hi.", "Hi."),
    ("<p>a\n \t<b>b</b>c<br>d &lt;i&gt; &amp;lt; 1 < 2<!-- <p>x --><script>'</p>'</script>e", "a bc d <i> &lt; 1 < 2e"),
    ("plain &am", "plain &am"), ("<a href='x", ""), ("<p></p>", ""), ("", ""),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_table_of_pages(spark):
    long = f"<article>{f'<p>{PROSE}</p>' * 20_000}</article>"
    rows = [(1, "u", None, "x"), (2, None, "<p>Hi.", "x"), (2, None, "<p>Hi.", "x"), (None, "u", long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.url or "", r.n_chars) for r in extract_main_text(pages).collect())
    assert got == [(0, "u", 20_000 * (len(PROSE) + 1) - 1), (1, "u", 0), (2, "", 3), (2, "", 3)]
    assert extract_main_text(pages.limit(0)).count() == 0
