"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

from ecoweave.llm.maintext import FIRST_COSTS, best_region, extract_main_text, learn_costs, main_text, text_blocks

LONG = "The river rose in the night and took the old wooden bridge with it before anyone had woken up"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News from everywhere</a></li><li><a href="/c">Contact us</a></li></ul>'


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>A title</title><style>p{{margin:0}}</style></head><body>{body}</body></html>"


def test_region_has_the_highest_score_of_all():
    """The scan against every possible run of blocks."""
    html = page("".join(f"<{t}>{'word ' * n}</{t}>" for t, n in [("p", 3), ("div", 9), ("li", 1), ("p", 1), ("h2", 2), ("p", 12), ("td", 1), ("p", 4)]))
    blocks = text_blocks(html)
    costs = {"p": 1.0, "li": 4.0, "td": 3.0, "h2": 0.5, "div": 2.0}

    def score(first: int, end: int) -> float:
        words = sum(b.words for b in blocks[first:end])
        return words - sum(costs.get(tag, 1.5) * n for k in range(first, end) for tag, n in blocks[k].before.items() if k > first)

    best = max(score(i, j) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1))
    assert abs(score(*best_region(blocks, costs)) - best) < 1e-9


def test_article_without_its_surroundings():
    body = (
        f'<div id="cookie-notice"><p>We use cookies. {LONG}</p></div><header><h1>The Daily Page</h1></header><nav>{MENU}</nav>'
        f'<main class="with-sidebar"><article><header><h1>Flood &amp; bridge</h1></header><p>{LONG}.</p>'
        f'<aside>{LONG}</aside><div class="ad-slot">Buy &euro;5 shoes</div><p>It was  built\n in<br>1871 by <a href="/x">Ann <b>Lee</b></a>.</p>'
        f"<form><label>Your name</label><input><button>Send</button></form><script>var a = '</p>';</script><ul><li>One</li><li>Two</li></ul>"
        f'<section id="comments"><article class="comment"><p>{LONG} {LONG}</p></article></section></article>'
        f'<div class="sidebar">{LONG}</div></main><footer>&copy; Nobody</footer>'
    )
    assert main_text(page(body), FIRST_COSTS) == f"Flood & bridge\n{LONG}.\nIt was built in 1871 by Ann Lee.\nOne\nTwo"


def test_unlabelled_page():
    """Nothing names the article or the link lists around it; only words and tags tell them apart."""
    body = f"<div><div>{MENU}</div><div><h1>Flood</h1><p>{LONG}.</p><p>{LONG}!</p></div><div>{MENU}{MENU}</div></div>"
    assert main_text(page(body), FIRST_COSTS) == f"Flood\n{LONG}.\n{LONG}!"


def test_costs_are_learned_from_labelled_pages():
    """Articles here end in short table rows, which the first costs would leave out."""
    lines = "".join(f"<table><tr><td>{w}.</td></tr></table>" for w in "Yes No Perhaps".split())
    pages = [page(f"<div>{MENU}</div><article><h1>Poem</h1><p>{LONG}</p>{lines}</article><div>{MENU}</div>")] * 3
    wanted = f"Poem\n{LONG}\nYes.\nNo.\nPerhaps."
    assert main_text(pages[0], FIRST_COSTS) != wanted
    costs = learn_costs(pages)
    assert main_text(pages[0], costs) == wanted
    assert main_text(pages[0].replace("article", "div"), costs) == wanted
    assert learn_costs([]) == FIRST_COSTS == learn_costs([page(LONG)])


def test_odd_rows(spark):
    deep = "<div>" * 20_000 + LONG + "</div>" * 20_000
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>&nbsp;"), (4, "u", "plain &lt;text"), (4, "u", "plain &lt;text"), (None, "u", deep), (6, "u", "<article><p>" + "word " * 400_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(table).collect()}
    assert [got[i].text for i in (1, 2, 3, 4, None)] == ["", "", "", "plain <text", LONG]
    assert got[6].n_chars == 5 * 400_000 - 1 and got[1].url == "u" and got[2].url is None
    assert extract_main_text(table).count() == 7 and extract_main_text(table.where("page_id > 9")).count() == 0
