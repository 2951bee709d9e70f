"""Tests for main text extraction. All inline pages, including the malformed ones, are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from aerolag.llm.corpus import read_table
from aerolag.llm.html_blocks import Zone, parse_outline
from aerolag.llm.main_text import extract_main_text, page_main_text
from aerolag.llm.suffixes import find_repeated_windows, build_suffix_array
from tests.llm.support import random_text, table, collect_row_counts

SCHEMA = "page_id long, url string, html string"
NOTICE = "We use small files to remember you and your choices here"


def extract_best_blocks(page):
    outline = parse_outline(page)
    return [
        text
        for zone, text in zip(outline.zones, outline.blocks)
        if zone == max(outline.zones) != Zone.FURNITURE
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; b&#233;\n\t<B>c</B>d<br>e<p>f &lt;p&gt;",
            ["a &amp; bé cd e", "f <p>"],
        ),
        (
            '<script>t="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<nav>n</nav><div>out</div><article><h1>t</h1><aside>s</aside>in</article><footer>f",
            ["t", "in"],
        ),
        (
            '<article><header><h1>t</h1>by x</header><p class="ad">buy<p>b<article>reply</article>',
            ["t", "b"],
        ),
        (
            '<main>a<form>f<button>go</button></form><div id="comments"><article>c</article></div>',
            ["a"],
        ),
        (
            '<form><div class="has-sidebar"><article>wrapped</article></div></form>',
            ["wrapped"],
        ),
        (
            '<div><a href=/a/>Home</a> | <a href="b">About us</a></div><div>text <a>link</a> text',
            ["text link text"],
        ),
        (
            '<p hidden>x</p><p style="display: none">y</p></div><p>kept<svg/>too<!-- open',
            ["kepttoo"],
        ),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep" + '<a href="' * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parses_blocks_and_assigns_zones(page, expected):
    assert extract_best_blocks(page) == expected


def test_suffix_array_and_repeated_windows_match_brute_force():
    rng = random.Random(19)
    for depth in (1, 3, 8):
        pages = [
            [rng.randrange(2) for _ in range(rng.randrange(40))] for _ in range(12)
        ]
        tokens = [token for page in pages for token in page]
        suffix_array, _ = build_suffix_array(np.array(tokens), depth)
        assert suffix_array.tolist() == sorted(
            range(len(tokens)), key=lambda start: tokens[start : start + depth]
        )
        doc_freq = Counter(
            ngram
            for p in pages
            for ngram in {tuple(p[i : i + depth]) for i in range(len(p) - depth + 1)}
        )
        starts = find_repeated_windows(
            np.array(tokens), np.cumsum([0, *map(len, pages)]), depth, 2
        )
        assert sorted(tuple(tokens[i : i + depth]) for i in starts) == sorted(
            ngram for ngram in doc_freq if doc_freq[ngram] > 1
        )


@pytest.mark.parametrize("shard_pages", [4, 512])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_pages):
    rng = random.Random(20)
    cases = []

    def add_case(host, page, expected_text):
        cases.append((len(cases), f"https://{host}/{len(cases)}", page, expected_text))

    teaser, quote, duplicate_text = (random_text(rng, 12) for _ in range(3))
    for i in range(30):
        story = random_text(rng, 40)
        rare_block = f"<div>{teaser}</div>" if i in (3, 17) else ""
        add_case(
            "plain.test",
            f"<div>{NOTICE} {i}</div>{rare_block}<div>{story}</div>",
            story,
        )
        quotes = [quote] if i % 2 else []
        article = "".join(f"<p>{block}" for block in (story, *quotes, NOTICE))
        add_case(
            "Marked.test:80" if i % 2 else "marked.test",
            f"<article>{article}",
            "\n".join([story, *quotes]),
        )
        title = f"Title {i}"
        comment = random_text(rng, 30)
        body = "".join(f"<p>{block}" for block in (story, *quotes))
        layout = f"<table><tr><td>{NOTICE}<td><div><h1>{title}</h1>{body}</div><div><p>{comment}</div></table>"
        add_case("nested.test", layout, "\n".join([title, story, *quotes]))
    for _ in range(2):
        add_case(
            "plain.test",
            f"<div>{NOTICE}</div><div>{duplicate_text}</div>",
            duplicate_text,
        )
    for _ in range(6):
        add_case("mirror.test", f"<p>{duplicate_text}", duplicate_text)
    add_case("alone.test", f"<p>{NOTICE}<p>{teaser}", f"{NOTICE}\n{teaser}")
    long_text = f"😀 {random_text(rng, 60_000)}"
    cases += [
        (900, None, None, ""),
        (901, "::", "", ""),
        (None, None, f"<p>{long_text}", long_text),
        cases[0],
    ]

    result = extract_main_text(
        table(spark, SCHEMA, [case[:3] for case in cases]), shard_pages=shard_pages
    )
    assert collect_row_counts(result.drop("n_repeated_words")) == Counter(
        (n, url, text, len(text)) for n, url, _, text in cases
    )


@pytest.mark.parametrize("shard_pages", [16, 1024])
def test_boilerplate_frequency_excludes_pages_without_visible_text(spark, shard_pages):
    rng = random.Random(26)
    quote = random_text(rng, 12)
    blank_pages = [None, "", "<p> </p>", "<script>var unseen = 1</script>"]
    cases = [("blank.test", page, "") for page in blank_pages]
    for host, repeats in (("few.test", 1), ("many.test", 150)):
        cases += [(host, page, "") for page in blank_pages * repeats]
        for i in range(10):
            content_blocks = [random_text(rng, 40), *([quote] if i < 7 else [])]
            article = "".join(
                f"<p>{block}"
                for block in (*content_blocks, *([NOTICE] if i >= 2 else []))
            )
            cases.append((host, f"<article>{article}", "\n".join(content_blocks)))

    pages = table(
        spark,
        SCHEMA,
        [(n, f"https://{host}/{n}", page) for n, (host, page, _) in enumerate(cases)],
    )
    result = extract_main_text(pages, shard_pages=shard_pages)
    assert dict(result.select("page_id", "text").collect()) == {
        n: text for n, (_, _, text) in enumerate(cases)
    }


def test_job_extracts_full_article_text(spark, medium_dir):
    expected = {}
    for page in read_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        expected[page.page_id] = "\n".join(filter(None, lines))
    assert (
        dict(page_main_text(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, SCHEMA, [])).isEmpty()
