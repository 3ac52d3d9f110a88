import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_extract, regexp_replace

from motionlake.llm import queries
from motionlake.llm.html_tree import Page
from motionlake.llm.site_templates import (
    TemplateThresholds,
    find_templates,
    with_main_text,
)
from motionlake.operators import joins

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = '< > / p div h1 b a li article nav = " x &amp; <!-- <p> </div>'.split()


def extract_main_text(pages):
    return {
        row.page_id: row
        for row in with_main_text(pages, find_templates(pages)).collect()
    }


def make_page_without_template_hints(story_id, extra_html=""):
    """Build a synthetic page whose template is detectable only by repetition across pages."""
    return (
        f"<div class=k1><div>Welcome to our <b>site</b></div></div><div class=k2><p>Story {story_id}."
        f"{extra_html}</div><table><tr><td>All rights<td>reserved</table>"
    )


def test_removes_subtrees_repeated_within_a_host(as_docs):
    base_url = "https://u@Big.example:80"
    rows = [
        (
            n,
            f"{base_url}/{n}",
            make_page_without_template_hints(n, "<p>A quote." * (n < 6)),
        )
        for n in range(9)
    ]
    rows += [
        (20, "https://small.example/", make_page_without_template_hints(20)),
        (21, None, make_page_without_template_hints(21)),
    ]
    rows += [
        (30 + n, f"https://copies.example/{n}", make_page_without_template_hints(30))
        for n in range(9)
    ]
    actual = extract_main_text(as_docs(rows, PAGE_SCHEMA))
    assert (actual[0].text, actual[8].text) == ("Story 0.\nA quote.", "Story 8.")
    assert actual[0].template_subtrees == 2
    for page_id in (20, 21, 30):
        assert (
            actual[page_id].text
            == f"Welcome to our site\nStory {page_id}.\nAll rights\nreserved"
        )


@pytest.mark.parametrize(
    "path, wrapper",
    [("{layout}/{n}", "page"), ("{n}?from=/{layout}/", "{layout} post-{n}")],
    ids=["section", "skeleton"],
)
def test_removes_templates_per_layout_within_a_host(as_docs, path, wrapper):
    # Synthetic data: three layouts, each used by a third of the host's pages.
    rows, expected = [], {}
    for n in range(100, 130):
        layout = ("news", "shop", "help")[n % 3]
        paragraphs = [f"Story {n}.", *["A quote."] * (n < 118)]
        markup = (
            f"<div class='{wrapper.format(layout=layout, n=n)}'><div>All about {layout}</div>"
            f"<article><p>{'<p>'.join(paragraphs)}<p>Terms of the {layout} desk.</article></div>"
        )
        rows.append(
            (n, f"https://big.example/{path.format(layout=layout, n=n)}", markup)
        )
        expected[n] = "\n".join(paragraphs)
    actual = extract_main_text(
        as_docs([*rows, (0, "https://other.example/news/1", rows[-1][2])], PAGE_SCHEMA)
    )
    assert actual.pop(0).text == "Story 129.\nTerms of the news desk."
    assert {n: row.text for n, row in actual.items()} == expected
    assert {row.template_subtrees for row in actual.values()} == {2}


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a&amp;b &lt;p&gt;\n\t c<b>d</b> &#233;&nbsp;<p>e<br>f",
            "a&b <p> cd é\ne\nf",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>text</p><footer>f</footer>",
            "text",
        ),
        (
            "<div class='ad'>buy</div><article><header><h1>T</h1></header><p>one<aside>side</aside>"
            "<form><button>go</button></form><ul><li>a<li>b</ul><p hidden>h</p>"
            "<section id=comments><article>reply</article></section></article><div>loose",
            "T\none\na\nb",
        ),
        (
            "<body class=has-sidebar><form><div class='wrap with-sidebar'><div><h1>T</h1>"
            "<p>long text of the story</div><div>misc</div><div class=sidebar>s</div></div></form>",
            "T\nlong text of the story\nmisc",
        ),
        (
            "<article><h1>T</h1><section><header><h2 class=section-header>S</h2></header><p>the text"
            "</section><div class=comments-area><h3>2 replies</h3></div></article>",
            "T\nS\nthe text",
        ),
        (
            "<div class=k1><h1>T</h1><p>A short story.</div><div class=k2><p>A far longer reply.",
            "T\nA short story.\nA far longer reply.",
        ),
        (
            "<ul><li><a>Home</a><li><a>About</a></ul><p>See <a>this</a> page",
            "See this page",
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids="characters scripts landmarks article wrappers sections unmarked links deep".split(),
)
def test_extracts_main_text_from_markup_alone(markup, text):
    assert Page(markup).main_text({}) == (text, 0)


@pytest.mark.parametrize(
    "markup",
    [
        "<article><h1>A</h1><section id=related-work><p>B</section><h2 id=market-share>C</h2>",
        "<article><h1>A</h1><table><tr class=header><th>B</table><span class=hljs-comment>C",
        "<article><h1>A</h1><section id=cookies><h2>B</h2></section><pre><span class=comment>C",
        "<div><h1>A</h1><div>B</div></div><div><article>C</article></div>",
        "<h1>A</h1><p class=lead>B</p><article><p>C</article>",
        "<header><h1>A</h1><p>B</header><article><p>C</article>",
        "<p>A</p><article><h1>B</h1></article><article><div>C</div></article>",
        "<div class='content has-sidebar'><h2>A</h2><p>B<p>C</div><div class=sidebar>D</div>",
    ],
)
def test_preserves_content_regardless_of_class_id_or_position(markup):
    assert Page(markup).main_text({}) == ("A\nB\nC", 0)


def test_removes_named_block_with_varying_text_at_repeated_position(as_docs):
    # Synthetic data.
    pages = [
        f"<div>Story {n}.</div><div id=promo-{n}>Buy number {n} today</div>"
        for n in range(4)
    ]
    rows = [
        (n, f"https://{'ab'[n // 3]}.example/", page) for n, page in enumerate(pages)
    ]
    actual = extract_main_text(as_docs(rows, PAGE_SCHEMA))
    assert (actual[0].text, actual[3].text) == (
        "Story 0.",
        "Story 3.\nBuy number 3 today",
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_removed_subtrees_match_brute_force_counts_per_host(
    as_docs, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rng = random.Random(1)
    hosts = rng.choices("aaaaaabbbcd", k=60)
    blocks_by_page = [
        [block for block in range(12) if rng.random() < (block / 12) ** 3]
        for _ in hosts
    ]
    block_counts = Counter(
        (host, block) for host, blocks in zip(hosts, blocks_by_page) for block in blocks
    )
    rows, expected = [], {}
    for n, (host, blocks) in enumerate(zip(hosts, blocks_by_page)):
        markup = "".join(f"<div>Box <b>{block}</b></div>" for block in blocks)
        rows.append(
            (n, f"https://{host}.example/{n}", f"<div>Story {n}.</div>{markup}")
        )
        retained = [
            block
            for block in blocks
            if block_counts[host, block] < min(5, max(3, hosts.count(host) / 2))
        ]
        expected[n] = "\n".join(
            [f"Story {n}.", *(f"Box {block}" for block in retained)]
        )
    assert {
        n: row.text for n, row in extract_main_text(as_docs(rows, PAGE_SCHEMA)).items()
    } == expected


def test_removes_recorded_menus_by_repetition_alone(spark, recorded_dir):
    pages = spark.read.parquet(f"{recorded_dir}/pages.parquet").withColumn(
        "url", lit("//site/")
    )
    generic_html = regexp_replace(
        "html", r"<(/?)(?:nav|ul|li|a|footer|article|div)\b[^>]*>", "<$1div>"
    )
    actual = extract_main_text(pages.withColumn("html", generic_html))
    rows = pages.withColumn(
        "menu", regexp_extract("html", "<nav>.*</nav>", 0)
    ).collect()
    menu_counts = Counter(page.menu for page in rows)
    repeated_menu_pages = [
        page
        for page in rows
        if menu_counts[page.menu] >= TemplateThresholds().many_pages
    ]
    assert repeated_menu_pages
    for page in repeated_menu_pages:
        prefix, article, _ = actual[page.page_id].text.partition(
            Page(page.html).main_text({})[0]
        )
        ads = re.findall('<div class="ad">(.*?)</div>', page.html, re.DOTALL)
        assert article and prefix.split() in [
            [],
            *(html.unescape(ad).split() for ad in ads),
        ]


@pytest.mark.parametrize(
    "body", ["<div><p>{}</div>", "<div>{}</div>", "<table><td>{}</table>"]
)
@pytest.mark.parametrize("introduction_words", [5, 30, 95])
def test_preserves_body_in_sibling_of_title_and_introduction(body, introduction_words):
    introduction = " ".join(["lead"] * introduction_words)
    body_text = " ".join(["body"] * (100 - introduction_words))
    markup = (
        f"<nav>menu</nav><div><div><h1>T</h1><p>{introduction}</div>{body.format(body_text)}</div>"
        "<div class=comments><p>A reply.</div><footer>f</footer>"
    )
    assert Page(markup).main_text({}) == (f"T\n{introduction}\n{body_text}", 0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_yields_trimmed_lines(fragments):
    text, _ = Page("".join(fragments)).main_text({})
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extracts_full_article_from_recorded_pages(spark, recorded_dir):
    actual = {
        row.page_id: row for row in queries.page_texts(spark, recorded_dir).collect()
    }
    for page in spark.read.parquet(f"{recorded_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert actual[page.page_id].text == "\n".join(filter(None, blocks))
    assert any(row.template_subtrees for row in actual.values())


def test_handles_edge_case_rows_and_empty_input(as_docs):
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (3, "", "<p>x" * 50_000),
        (3, "", "<p>x" * 50_000),
    ]
    pages = as_docs([*rows, (None, "http://a/", "y")], PAGE_SCHEMA).withColumn(
        "text", lit(1)
    )
    actual = with_main_text(pages, find_templates(pages)).collect()
    assert sorted(len(row.text) for row in actual) == [0, 0, 1, 99_999, 99_999]
    assert extract_main_text(as_docs([], PAGE_SCHEMA)) == {}
