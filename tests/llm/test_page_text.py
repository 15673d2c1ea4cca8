"""Main texts of pages, on pages made up for the tests, of which the article is known."""

from random import Random

import pytest

from shoptally.llm import page_text

WORDS = "river stone paper cloud engine garden signal winter copper lantern".split()
SCHEMA = "page_id long, url string, html string"


def texts(spark, pages, parts=3):
    frame = spark.createDataFrame(pages, SCHEMA).repartition(parts)
    return {r["page_id"]: r["text"] for r in page_text.extract_text(frame).collect()}


def made_pages(count, layout, seed=1):
    """Pages of one host in a layout without names or an article element, and the article of each."""
    random, pages, articles = Random(seed), [], {}
    for i in range(count):
        lines = [" ".join(random.choices(WORDS, k=random.randint(8, 30))) + f" {i}" for _ in range(random.randint(1, 4))]
        body = "".join(f"<p>{line}</p>" for line in lines)
        extra = "<div>Today only: two for one</div>" if i % 5 == 0 else ""
        pages.append((i, f"https://one.example/{i}", layout.format(body=body, extra=extra)))
        articles[i] = "\n".join(lines)
    return pages, articles


@pytest.mark.parametrize("parts", [1, 7])
def test_unnamed_containers_are_told_apart_by_comparing_pages(spark, parts):
    layout = (
        "<body><div><div>Home</div><div>Shop</div></div>{extra}<div><div>{body}</div></div>"
        "<div><div>About us</div><div>All rights</div><div>Terms</div></div></body>"
    )
    pages, articles = made_pages(430, layout)
    assert texts(spark, pages, parts) == articles


def test_a_page_of_its_own_host(spark):
    words = "A long walk along the river with stones and clouds, told at length. " * 3
    cases = {
        "header": f"<body><header>My site</header><div><h1>Walk</h1><p>{words}</p></div></body>",
        "advert": f"<body><article><h1>Walk</h1><p class='advert'>Buy boots<p>{words}</p></article></body>",
        "comment": f"<body><article><h1>Walk</h1><p>{words}</p><ul><li class='comment'>First!<li class='comment'>Me too</ul></article></body>",
        "share": f"<body><nav>Home</nav><div class='post share'><h1>Walk</h1><p>{words}</p></div></body>",
        "comments": f"<body><article><h1>Walk</h1><p>{words}</p></article><div class='comments'><h2>Replies</h2><p>{words * 9}</p></div></body>",
        "deep": "<body>" + "<div>" * 5_000 + f"<h1>Walk</h1><p>{words}</p>" + "</div>" * 5_000 + "<footer>Bye</footer></body>",
    }
    pages = [(i, f"http://{name}.example/", html) for i, (name, html) in enumerate(cases.items())]
    found = texts(spark, pages)
    assert {name: found[i] for i, name in enumerate(cases)} == dict.fromkeys(cases, "Walk\n" + words.strip())


def test_odd_pages(spark):
    long = "word " * 200_000
    pages = [
        (1, None, None), (2, None, ""), (3, "http://a.example/x", "<nav>Menu</nav>"), (4, "no url", "plain &amp; simple"),
        (4, "no url", "plain &amp; simple"), (None, "http://b.example", "<p>x</p>"), (5, "http://c.example", f"<article><p>{long}</p></article>"),
    ]
    frame = spark.createDataFrame(pages, SCHEMA).selectExpr("*", "'mine' as host", "1 as rank", "2 as template", "3 as text")
    out = page_text.extract_text(frame)
    found = sorted(((r["page_id"] or 0, r["text"]) for r in out.collect()))
    assert found == [(0, "x"), (1, ""), (2, ""), (3, ""), (4, "plain & simple"), (4, "plain & simple"), (5, long.strip())]
    assert page_text.extract_text(frame.limit(0)).count() == 0
