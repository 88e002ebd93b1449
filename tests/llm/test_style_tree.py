"""Test HTML parsing, style tree node importance and main text extraction on synthetic sites."""

import math
import random
from collections import Counter

import pytest

from rosterlake.llm.dom import Page
from rosterlake.llm.pruning import extract_page_text
from rosterlake.llm.style_tree import (
    extract_main_text,
    compute_node_importance,
    extract_node_occurrences,
)
from tests.compare import assert_rows
from tests.llm.prose import generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p>"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><!-- <p>old</p> -->
<div id="cookieNotice">We use cookies</div><div class="layout with-sidebar"><main><article class="tag-social">
<header><h1>Fish &amp; chips</h1></header><p>One <a href="/x" title="a>b">link</a>,<span class="ad">buy</span>
  two&nbsp;lines<div class="ad-slot">Buy</div><ul><li>caf&eacute;<li>1 < 2</ul><form><p>Your name</form>
<p hidden>secret<p><b>last<br><section class="comments"><p>First!</p></section><footer>Tags</footer></article>
<div>Teaser</div></main><aside>More</aside></div><footer>&copy; Site</footer>"""


def make_non_semantic_page(page_id: int, lines: list[str]) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return (
        "<div class='a'>Welcome to our site, where a long greeting opens every single page</div>"
        f"<div class='b'>{''.join(f'<p>{line}</p>' for line in lines)}<div class='c'>Print this page</div></div>"
        f"<div><p>You are visitor {page_id}</p><p>All rights reserved</p></div>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (SEMANTIC_HTML, "Fish & chips\nOne link, two lines\ncafé\n1 < 2\nlast"),
        ("just  text", "just text"),
        (
            "<p>a</div></p>b<table><tr><td>c<td>d<tr><td>e</table><p>cut <a href='",
            "a\nb\nc\nd\ne\ncut",
        ),
        (
            "<div><a href='/'>Home</a> <a href='/a'>About</a></div><div><p>Body &lt;p&gt;</div>",
            "Body <p>",
        ),
        (
            "<form><h1>Title</h1><p>All in one form</p><button>Go</button></form>",
            "Title\nAll in one form",
        ),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        ("<nav>only a menu</nav><script>never closed", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["marked", "plain", "broken", "menu", "wrapped", "listing", "nothing", "deep"],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_page_text(Page(html), set()) == text


def test_node_importance_matches_entropy_formula(frame):
    bodies = ["<p>aa</p>", "<p>aa</p>", "<p>bb</p>", "<p>cc</p><p>dd</p>"]
    pages_df = frame(
        PAGES_SCHEMA,
        *(
            (1, "http://a.example/", f"<div>{body}</div><h2>same</h2>")
            for body in bodies
        ),
    )
    layout_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert_rows(
        compute_node_importance(extract_node_occurrences(pages_df)).selectExpr(
            "size(path)", "pages", "round(importance, 9)"
        ),
        (1, 4, 0.9 * (1 - (2 + 16) / 26)),
        (2, 4, 0.0),
        (2, 4, 0.19 * layout_entropy + 0.81 * 0.8),
        (3, 4, 0.9 * 0.8),
    )


def test_removes_boilerplate_and_preserves_articles(frame, with_clashes, either_scale):
    rng = random.Random(16)
    articles = [
        [" ".join(generate_prose(rng, 5).split()) for _ in range(count)] + ["Thanks."]
        for count in [*range(1, 12), 3000]
    ]
    cases = [
        (n, f"http://A.example/{n}", make_non_semantic_page(n, lines), "\n".join(lines))
        for n, lines in enumerate(articles)
    ]
    cases += [
        (
            20,
            "http://copies.example/",
            "<article><p>One text</p></article><div>Imprint</div>",
            "One text",
        )
    ] * 5
    cases += [
        (
            21,
            "http://b.example/",
            "<div class='b'><p>Alone</p><div class='c'>Print</div></div>",
            "Alone\nPrint",
        ),
        (22, "http://a.example/", None, ""),
        (22, None, "", ""),
        (None, "no url", "<div>" * 200 + "😀", "😀"),
    ]
    actual = extract_main_text(
        with_clashes(frame(PAGES_SCHEMA, *(case[:3] for case in cases)))
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_prunes_by_importance_inside_and_outside_article(frame):
    rng, cases = random.Random(21), []
    for n in range(6):
        title, lead, first_body, second_body = (
            " ".join(generate_prose(rng, length).split()) for length in (4, 12, 60, 30)
        )
        html = (
            f"<div>Our site</div><h1>{title}</h1><p>{lead}</p><article><p>{first_body}</p><table><tr><td>{n}7</table>"
            f"<div>All rights reserved 2020</div></article><article><p>{second_body}</p></article><div>Imprint</div>"
        )
        cases.append(
            (
                n,
                f"http://a.example/{n}",
                html,
                "\n".join([title, lead, first_body, f"{n}7", second_body]),
            )
        )
    actual_df = extract_main_text(frame(PAGES_SCHEMA, *(case[:3] for case in cases)))
    assert_rows(
        actual_df.select("page_id", "text"), *((case[0], case[3]) for case in cases)
    )


def test_single_page_preserves_headline_lead_and_sibling_articles():
    html = "<div>Site</div><h1>Title</h1><p>Lead</p><article>First part</article><article>Second</article><p>Imprint"
    assert extract_page_text(Page(html), set()) == "Title\nLead\nFirst part\nSecond"


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame(PAGES_SCHEMA)).collect() == []
