"""Test main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gapsmith.llm.html_extraction import extract_main_text, learn_host_paths
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, table

SCHEMA = "page_id bigint, url string, html string"
MENU_HTML = "<ul>" + "<li><a href='/x'>Menu entry</a>" * 5 + "</ul>"
SOURCES_HTML = "<ul>" + "<li><a href='/x'>A source</a>" * 3 + "</ul>"
BODY = "The article goes on for quite a while, and then some more."

PAGES = {
    None: "",
    "": "",
    "just text": "just text",
    f"<nav>{MENU_HTML}</nav><article></article><footer>Imprint</footer>": "",
    "<title>Tab</title><p>a &amp;amp; b&#33; &lt;i&gt; &copy\t\n x<b>y</b>z 1 < 2</p>": "a &amp; b! <i> © xyz 1 < 2",
    '<script>var end = "</p>";</script><!-- <p>no</p> --><P title="a > b">one<br>two<P><b>three': "one\ntwo\nthree",
    f"<article><header><h1>Title</h1><p>By someone</p></header><p>{BODY}<div class='ad-slot'>Buy</div>"
    "<ul><li>first<li>second</ul><form><label>Mail</label></form><p hidden>no<p style='display: none'>no</p>"
    f"<section id=comments><p>{BODY * 5}</section></article>": f"Title\n{BODY}\nfirst\nsecond",
    f"<body class='sidebar'><form><div class='page with-sidebar'><div class=cookieBanner>Accept</div><div>{MENU_HTML}</div>"
    f"<div class=post><h1>Title</h1><p>{BODY}</p><h2 id=comments>On comments</h2></div>": f"Title\n{BODY}\nOn comments",
    f"<table><tr><td>{MENU_HTML}<td><p>{BODY}<p>See <a href=/a>this</a>.<tr><td>Legal</table>": f"{BODY}\nSee this.",
    f"<div class=t><p>{BODY}</div><div class=x1>Offer</div><div class=t><p>Rest</div>": f"{BODY}\nRest",
    f"<div class=story><div>{BODY}</div><div>Short</div></div><aside>{BODY * 3}</aside>": f"{BODY}\nShort",
    f"<article><p>{BODY}</p></div></span><script>never closed <p>x</p>": BODY,
    f"<p>Slogan</p><article class='post comments-open'><h2>Title</h2><p>{BODY}</article>": f"Title\n{BODY}",
    f"<div class=layout-sidebar-right><article><p>{BODY}</article><div class=sidebar><p>{BODY * 9}</div></div>": BODY,
    f"<div class=post><p>{BODY}</div><div id=comments><h2>Replies</h2><article class=comment><p>{BODY * 20}": BODY,
    f"<article><p>{BODY}<section id=related-work>Earlier</section><section id=social-impact>Later</section>"
    "<section id=related-posts>More posts</section><div id=comment-list>Nice!</div>": f"{BODY}\nEarlier\nLater",
    f"<article><p>{BODY}<table><tr class=header><th>Year<tr><td class=comment>1999</table><b class=share>Share</b>"
    "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>": f"{BODY}\nYear\n1999\nx = 1 # one",
    f"<article><p>{BODY}</p>{SOURCES_HTML}<ul class=share><li>Mail</ul></article>": BODY
    + "\nA source" * 3,
    f"{MENU_HTML}<div class=entry><p>{BODY}</p>{SOURCES_HTML}</div>": BODY
    + "\nA source" * 3,
    f"<div class='{'utility-class ' * 30}'>" * 8
    + f"<div class=k>Slogan</div><div class=q><p>{BODY}</div><div class=z>A reader writes</div>": BODY,
    "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";": "deep �",
    "<article>" + "<p>again</p>" * 50_000: "\n".join(["again"] * 50_000),
}


def test_extracts_text_from_standalone_pages(spark):
    rows = [
        (i, (None, "no url", f"https://host{i}.example/")[i % 3], html)
        for i, html in enumerate(PAGES)
    ]
    rows += [rows[2], (None, *rows[2][1:])]
    texts = extract_main_text(with_conflicting_columns(table(spark, SCHEMA, rows)))
    assert_same_rows(
        texts.drop("path"), [(page_id, url, PAGES[html]) for page_id, url, html in rows]
    )


def make_unlabeled_page(page_id: int, article: str, comments: str) -> str:
    """Build a page whose tag and class names do not distinguish the article from the comments."""
    return f"<div class=k1>{MENU_HTML}</div><div class='q p-{page_id}'><p>{article}</div><div class=z><p>{comments}</div>"


def test_host_consensus_overrides_page_level_path(spark, any_limits):
    articles = [
        " ".join(generate_prose(8 if i < 4 else 200, seed=i).split()) for i in range(30)
    ] + [""]
    rows = [
        (
            i,
            f"http://Blog.example/{i}",
            make_unlabeled_page(i, text, generate_prose(60, -i)),
        )
        for i, text in enumerate(articles)
    ]
    other_template = (31, "http://blog.example/about", f"<section><p>{BODY}</section>")
    other_host = (32, "http://lonely.example/", rows[0][2])
    texts = collect_by_key(
        extract_main_text(table(spark, SCHEMA, [*rows, other_template, other_host])),
        "page_id",
    )
    assert [texts[i].text for i in range(32)] == [*articles, BODY]
    assert (texts[0].path, texts[32].path) == ("body>div.p-.q", "body>div.z")


def test_rare_template_keeps_its_own_path(spark):
    common = f"<p>{BODY}"
    rare = f"<p>Slogan</p><div class=q><p>{BODY}</div>"
    pages = table(
        spark,
        SCHEMA,
        [(i, "http://a.example/", rare if i < 8 else common) for i in range(20)],
    )
    expected = [
        ("a.example", "body>div.q", 8 / 10, True, False),
        ("a.example", "body", 12 / 22, True, False),
    ]
    assert_same_rows(learn_host_paths(pages), expected)
    texts = extract_main_text(pages, learn_host_paths(pages)).select(
        "page_id", "text", "path"
    )
    assert_same_rows(
        texts, [(i, BODY, "body>div.q" if i < 8 else "body") for i in range(20)]
    )


def test_learns_consensus_per_template_on_large_host(spark, any_limits):
    rows, expected = [], []
    for name in "abcdefghijklmnopqrst":
        for i, article in enumerate([BODY * 9] * 3 + [f"Brief {name}."]):
            html = f"<div class=q{name}><p>{article}</div><div class=z{name}><p>{BODY * 3}</div>"
            rows.append((None, f"http://a.example/{name}/{i}", html))
            expected.append((rows[-1][1], article, f"body>div.q{name}"))
    assert_same_rows(
        extract_main_text(table(spark, SCHEMA, rows)).drop("page_id"), expected
    )


@pytest.mark.parametrize(("usual", "others"), [(30, 20), (300, 3), (30, 1)])
def test_empty_container_at_consensus_path_does_not_replace_article(
    spark, usual, others
):
    pages = [f"<div class=lead><p>{BODY}</div>"] * usual + [
        f"<div class=lead></div><article><p>{BODY}"
    ] * others
    texts = extract_main_text(
        table(
            spark,
            SCHEMA,
            [(i, "http://a.example/", html) for i, html in enumerate(pages)],
        )
    )
    assert [row.text for row in texts.collect()] == [BODY] * len(pages)


def reference_container_vote(pages: list[dict[str, int]]) -> list[str]:
    """Return the container to extract from each page of a host. Each page maps container names to text lengths."""
    page_votes = [max(page, key=page.get) for page in pages]
    votes = Counter(page_votes)
    occurrences = Counter(name for page in pages for name in page)
    nonempty = Counter(name for page in pages for name in page if page[name])
    selected = []
    for page, vote in zip(pages, page_votes):
        is_minority = 2 <= votes[vote] < nonempty[vote] / 2
        candidates = [
            name
            for name in page
            if page[name] or is_minority and 10 * nonempty[name] > 9 * occurrences[name]
        ]
        ranks = {
            name: (-votes[name] / (occurrences[name] + 2), name != vote, name)
            for name in candidates
            if votes[name] >= 2
        }
        selected.append(min(ranks, key=ranks.get, default=vote))
    return selected


def test_multi_template_hosts_match_reference_vote(spark):
    rng = random.Random(0)
    rows = []
    expected = []
    n_overridden = 0
    # This host's last page has two paths tied on confidence, and its top-scoring path appears on no other page.
    hosts = [[{"x": 1}, {"x": 1}, {"y": 1}, {"y": 1}, {"y": 1, "x": 1, "z": 9}]]
    for n_pages in (3, 8, 30, 30, 120, 120):
        templates = [rng.sample("pqrstu", 3) for _ in range(3)]
        text_lengths = rng.choices(
            [(9, 2, 0), (9, 0, 1), (2, 9, 1), (0, 9, 1), (1, 0, 9)],
            [10, 8, 3, 1, 1],
            k=n_pages,
        )
        hosts.append(
            [dict(zip(rng.choice(templates), lengths)) for lengths in text_lengths]
        )
    for host, pages in enumerate(hosts):
        for page, name in zip(pages, reference_container_vote(pages)):
            html = "".join(
                f"<div class={container}>{container * 10 * length}</div>"
                for container, length in page.items()
            )
            rows.append((len(rows), f"http://host{host}.example/", html))
            expected.append((*rows[-1][:2], name * 10 * page[name], f"body>div.{name}"))
            n_overridden += page[name] < 9
    assert n_overridden > 30 and expected[4][3] == "body>div.x"
    assert_same_rows(extract_main_text(table(spark, SCHEMA, rows)), expected)


def test_empty_input(spark):
    assert extract_main_text(table(spark, SCHEMA, [])).collect() == []
