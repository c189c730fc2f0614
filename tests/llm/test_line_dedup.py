"""Tests for per-site boilerplate line removal."""

import random
from collections import Counter

import pytest

from evenhand.llm.line_dedup import extract_host, remove_boilerplate_lines
from tests.llm.prose import generate_article, apply_random_edits, paragraph

SCHEMA = "page_id long, site string, text string"


def brute_force(rows, max_ratio, min_pages):
    pages_per_site = Counter(site for _, site, _ in rows)
    pages_per_line = Counter(
        (site, line)
        for _, site, text in rows
        for line in {x.strip() for x in (text or "").split("\n")}
    )
    for page_id, site, text in rows:
        lines = text.split("\n") if text else []
        counts = [
            pages_per_line[site, line.strip()] if line.strip() else 0 for line in lines
        ]
        retained = [
            x
            for x, n in zip(lines, counts)
            if n < min_pages or n / pages_per_site[site] <= max_ratio
        ]
        yield page_id, site, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


@pytest.mark.parametrize("salted", [False, True])
def test_matches_brute_force(request, table, salted):
    if salted:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(1)
    boilerplate = ["Home", " Home\r", "Cookies", "", "  ", "Rare note"]
    rows = [
        (
            page_id,
            rng.choice(["big"] * 4 + [None, "small", f"site{page_id % 30}"]),
            "\n".join(
                [*rng.choices(boilerplate, [5, 2, 2, 3, 1, 1], k=2), paragraph(rng, 6)]
            ),
        )
        for page_id in range(400)
    ]
    rows += [
        (400, "big", None),
        (401, "big", ""),
        (402, "big", "Home"),
        (None, "lone", None),
    ]
    rows += [rows[0], rows[0], (403, "big", "Home\n" + generate_article(rng, 5_000))]
    result = remove_boilerplate_lines(
        table(SCHEMA, rows).repartition(3), "site", max_ratio=0.25
    )
    assert Counter(map(tuple, result.collect())) == Counter(brute_force(rows, 0.25, 3))


def test_keeps_line_at_max_ratio_and_preserves_extra_columns(table):
    texts = ["three\nfour"] * 3 + ["four\nfour\nown"] + [f"own {i}" for i in range(6)]
    pages = table(SCHEMA, [(i, "a", text) for i, text in enumerate(texts)])
    pages = pages.selectExpr(
        "*", "'x' AS n_lines", "map(1, 2) AS boilerplate", "3 AS line"
    )
    rows = sorted(remove_boilerplate_lines(pages, "site", max_ratio=0.3).collect())
    assert rows[0] == (0, "a", "three", {1: 2}, 3, 2, 1)
    assert rows[3] == (3, "a", "own", {1: 2}, 3, 3, 2)


def test_removes_all_boilerplate_lines_for_any_list_length(table):
    lengths = [*range(10), 15, 16, 17, 40_000]
    boilerplate = {n: "".join(f"line {i}\n" for i in range(n)) for n in lengths}
    rows = [
        (page_id, str(n), f"{boilerplate[n]}own {page_id}")
        for n in lengths
        for page_id in range(3)
    ]
    result = remove_boilerplate_lines(table(SCHEMA, rows), "site").collect()
    expected = [
        (page_id, str(n), f"own {page_id}", n + 1, n)
        for n in lengths
        for page_id in range(3)
    ]
    assert sorted(result) == sorted(expected)


@pytest.mark.parametrize("salted", [False, True])
def test_copy_share_preserves_duplicate_bodies_and_removes_footers(
    request, table, salted
):
    if salted:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(2)
    duplicate_body = generate_article(rng, 6)
    near_duplicate_base = generate_article(rng, 6)
    bodies = [generate_article(rng, 4) for _ in range(40)] + [duplicate_body] * 40
    bodies += [apply_random_edits(rng, near_duplicate_base, 2) for _ in range(40)]
    rows = [(page_id, "a", f"{body}\nCookies") for page_id, body in enumerate(bodies)]
    unchanged_rows = [
        (200, "a", None),
        (201, "a", ""),
        *[(202, None, duplicate_body)] * 3,
    ]
    pages = table(SCHEMA, rows + unchanged_rows).selectExpr("*", "1 AS frequent")

    result = remove_boilerplate_lines(pages, "site", copy_share=0.5)
    assert [row.text for row in sorted(result.collect())] == bodies + [
        t for *_, t in unchanged_rows
    ]
    assert (
        remove_boilerplate_lines(pages, "site").filter("page_id = 40").first().text
        == ""
    )


def test_extract_host(table):
    expected_hosts = {
        "https://WWW.Example.org./a?b=c": "example.org",
        "http://user:p@ss@blog.example.org:8080#top": "blog.example.org",
        "http://[::1]:80/": "[::1]",
        "not a url": None,
        None: None,
    }
    urls = table("url string", [(url,) for url in expected_hosts])
    assert dict(urls.select("url", extract_host("url")).collect()) == expected_hosts


def test_empty_table(table):
    assert remove_boilerplate_lines(table(SCHEMA, []), "site").collect() == []
