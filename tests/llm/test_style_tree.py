"""All pages in this module, including the malformed ones, are synthetic test data."""

import random
from itertools import product

import pytest

from ludomart.llm import lookups, style_tree
from ludomart.llm.style_tree import (
    extract_main_text,
    extract_page_text,
    build_site_nodes,
    build_site_trees,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", list(rows))
    )


def article(seed):
    blocks = [
        generate_text(seed, 4),
        *(generate_text(seed * 10 + n, 30) for n in range(1 + seed % 4)),
    ]
    return "<h1>{}</h1><p>{}".format(blocks[0], "<p>".join(blocks[1:])), " ".join(
        blocks
    )


def make_non_semantic_page(seed):
    """Build a page with non-semantic markup, a long notice and boilerplate inside the article."""
    return (
        f'<div class="k1"><ul>{LINKS}</ul></div><div class="k2"><p>{generate_text(-1, 400)}</p></div>'
        f'<div class="k3">{article(seed)[0]}<div class="k4">{generate_text(-2, 12)} {seed}</div>'
        f'<p class="k5">{generate_text(-3 - seed % 2, 9)}</p></div>'
        f'<div class="k6"><div class="k7"><b>reader</b><p>{generate_text(seed + 500, 25)}</p></div></div>'
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p>a<b>b</b>\n&amp;&nbsp;&#233;<br>c<p>1 < 2 &lt;p&gt;",
            "ab & é c 1 < 2 <p>",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><p title="a>b">c<!-- <p>d',
            "c",
        ),
        ("<nav>n</nav><article></article><footer>f</footer>", ""),
        (
            "<header><h1>site</h1></header><article><header><h1>a</h1></header><p>b</article>",
            "a b",
        ),
        (
            '<form><div class="has-sidebar"><h1>a</h1><p>b b b b</div><aside>s</aside></form>',
            "a b b b b",
        ),
        (
            '<article><p>a<div class="ad-slot">x</div><p hidden>x<p>b<button>x</button></article>',
            "a b",
        ),
        (
            '<main><p>a</p><div id="comments"><article><p>x x x x x</article></div></main>',
            "a",
        ),
        (
            '<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><h2 id="menu">f',
            "a b c d e f",
        ),
        (
            "<div><h1>a</h1></div><div><section><p>b b<p>c</section><section><p>d</section></div>",
            "a b b c d",
        ),
        (
            '<article><p>a <a href="x">link</a><p><a href="x">only link</a></article>',
            "a link only link",
        ),
        (f"<article><p>a</p><ul>{LINKS}</ul></article>", "a"),
        ('<div><a href="x">never closed</div><div><p>a<p>b</div>', "a b"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "junk", ["<div>", "<", "<a b='", "</x>", "<p>", "<!--", "<script "]
)
def test_parses_malformed_markup_in_linear_time(junk):
    assert extract_page_text("<article>kept" + junk * 30_000).startswith("kept")


def test_site_tree_removes_boilerplate_from_non_semantic_markup(spark):
    rows = [
        (n, f"https://Site.example/{n}", make_non_semantic_page(n))
        for n in range(1, 25)
    ]
    assert extract_page_text(rows[0][2]) != article(1)[1]
    assert_rows_equal(
        extract_main_text(pages(spark, rows)),
        [(n, url, article(n)[1]) for n, url, _ in rows],
    )


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    html_by_id = {n: make_non_semantic_page(n) for n in range(1, 25)}
    html_by_id |= {n: f"<article>{article(n)[0]}</article>" for n in range(25, 2600)}
    rows = [(n, f"https://site.example/{n}", html) for n, html in html_by_id.items()]
    assert_rows_equal(
        extract_main_text(pages(spark, rows)),
        [(n, url, article(n)[1]) for n, url, _ in rows],
    )


def test_prebuilt_trees_prune_unseen_pages_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(style_tree, "BROADCAST_NODES", -1)
    rows = [
        (1, "//site.example", make_non_semantic_page(n), article(n)[1])
        for n in range(1, 28)
    ]
    trees_df = build_site_trees(build_site_nodes(pages(spark, rows[:24])))
    unseen_rows = [*rows[24:], rows[-1], (None, None, *article(1))]
    extracted_df = extract_main_text(pages(spark, unseen_rows), trees_df)
    assert_rows_equal(
        extracted_df, [(key, url, expected) for key, url, _, expected in unseen_rows]
    )


PAGE_TEMPLATES = [
    "<header>{name}</header><nav>{menu}</nav><div role=alert>{notice}</div><main><article>{body}"
    "</article><section id=comments>{thread}</section></main><aside>{teaser}</aside>",
    "<div id=top>{name}{menu}</div><div class=cookieBar>{notice}</div><div class=wrap>"
    "<div class=post>{body}</div><div class=comments>{thread}</div><div id=side>{teaser}</div>",
    "<div class=a>{name}</div>{menu}<div class=b><div class=c>{teaser}</div><div class=d>{body}"
    "</div><div class=e>{thread}</div></div><div class=f>{notice}</div>",
    "<div>{name}{menu}</div><div>{notice}</div><div>{body}<div>{thread}</div></div>",
    "<table><tr><td colspan=2>{name}<tr><td>{menu}{teaser}<td>{body}<tr><td>{thread}<td>{notice}",
    "<form><div>{name}{menu}</div><article>{body}</article><div>{thread}</div>{notice}</form>",
    "{menu}<main>{body}<div><h3>Your say</h3>{teaser}{teaser}</div></main><div>{notice}</div>",
]
BODY_TEMPLATES = [
    "<h1>{}</h1><p>{}</p><h2>{}</h2><ul><li>{}</li></ul><blockquote>{}</blockquote>",
    "<p>{}<p>{}<div class=z><a href=/x>Buy now</a></div><p>{}<p>{}<p>{}",
    "<h2>{}</h2>{}<br><br>{}<br><br>{}<br><br>{}",
    "<div>{}</div><div><p>{}</p></div><div><p>{}</p></div><div>{}</div><div><p>{}</p></div>",
    "<h1>{}</h1><div class=y><p>{}<p>{}</div><div class=z>Buy</div><div class=y><p>{}<p>{}</div>",
    "<div class=t><h1>{}</h1></div><div class=u><p>{}<p>{}</div><div class=v><p>{}<p>{}</div>",
    "<div><p>{}<p>{}</div><div><p>{}<p>{}<p>{}</div>",
    "<h2>{}</h2><div class=u><p>{}<p>{}<table><tr><td>{}<td>{}</table></div>",
]


def test_extracts_main_text_across_layouts(spark):
    rng, rows = random.Random(0), []

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    for site, (layout, body) in enumerate(product(PAGE_TEMPLATES, BODY_TEMPLATES)):
        site_fields = {
            "name": "<h1>Site</h1>",
            "menu": f"<ul>{LINKS}</ul>",
            "notice": random_text(20, 60),
        }
        for page in range(6):
            blocks = [random_text(3, 8), *(random_text(10, 120) for _ in range(4))]
            thread = "".join(
                f"<div><b>{random_text(1, 2)}</b><p>{random_text(5, 60)}</div>"
                for _ in range(page)
            )
            page_fields = {
                "body": body.format(*blocks),
                "thread": thread,
                "teaser": f"<p>{random_text(10, 30)}</p>",
            }
            rows.append(
                (
                    page,
                    f"//{site}.example",
                    layout.format(**site_fields, **page_fields),
                    " ".join(blocks),
                )
            )
    text_by_page = {
        row[:2]: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert [row[:2] for row in rows if text_by_page[row[:2]] != row[3]] == []


def test_node_importance_equals_entropy(spark):
    bodies = ["<p>a", "<p>b", "<h2>c", "<h2>d"]
    rows = [
        (1, "//x.example", f"<div>same</div><section>{body}</section>")
        for body in bodies
    ]
    nodes_df = build_site_nodes(pages(spark, rows)).select(
        "pages", "presentation", "content", "chars"
    )
    root = (4, 0.0, 1.0, 0.0)
    boilerplate = (4, 0.0, 0.138647, 4.0)
    leaf = (2, 0.0, 1.0, 1.0)
    assert_rows_equal(nodes_df, [root, boilerplate, (4, 0.5, 1.0, 0.5), leaf])


def test_preserves_text_of_duplicate_pages_shared_lines_and_edge_cases(spark):
    html, text = article(3)
    rows = [(1, "http://copies.example/", f"<div>{html}</div>", text)] * 5
    rows += [
        (
            n,
            "http://lines.example/",
            f"<article>{article(n)[0]}<p>Licensed.",
            f"{article(n)[1]} Licensed.",
        )
        for n in range(10, 20)
    ]
    rows += [
        (None, None, html, text),
        (2, "no url", None, ""),
        (3, "http://lines.example", "", ""),
    ]
    rows += [
        (
            4,
            "http://long.example",
            f"<p>{generate_text(1, 100_000)}",
            generate_text(1, 100_000),
        )
    ]
    extracted_df = extract_main_text(pages(spark, rows))
    assert_rows_equal(
        extracted_df, [(key, url, expected) for key, url, _, expected in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
