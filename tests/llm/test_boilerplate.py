from collections import defaultdict
from urllib.parse import urlsplit

from postroom.llm import queries
from postroom.llm.boilerplate import host_of, remove_boilerplate
from postroom.llm.markup import page_text
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    data_dir,
    evaluate,
    create_df,
    collect_sorted_rows,
)

PAGES = {"page_id": "bigint", "url": "string", "text": "string"}


def brute_force_boilerplate(
    rows: list[dict], max_ratio: float = 0.1, min_pages: int = 3
) -> list[dict]:
    hosts = [urlsplit(row["url"] or "").hostname for row in rows]
    page_lines = [row["text"].split("\n") if row["text"] else [] for row in rows]
    urls_by_host_line = defaultdict(set)
    for row, host, lines in zip(rows, hosts, page_lines):
        for line in [None, *map(str.strip, lines)]:
            urls_by_host_line[host, line].add(row["url"])

    def should_keep_line(host: str | None, line: str) -> bool:
        count = len(urls_by_host_line[host, line])
        return (
            not host
            or not line
            or count < min_pages
            or count / len(urls_by_host_line[host, None]) <= max_ratio
        )

    results = []
    for row, host, lines in zip(rows, hosts, page_lines):
        content_lines = [line for line in lines if should_keep_line(host, line.strip())]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(content_lines)}
        results.append(
            {
                "url": row["url"],
                "text": row["text"] and "\n".join(content_lines),
                **counts,
            }
        )
    return results


def test_extracts_host_from_url(spark):
    urls = [
        "https://Ann@WWW.Site.example:8080/a@b?c",
        "//[::1]/x",
        "http://a_b.example#top",
        "site.example/x",
        None,
    ]
    assert evaluate(spark, host_of, urls) == [
        "www.site.example",
        "[::1]",
        "a_b.example",
        "",
        "",
    ]


def test_removes_boilerplate_per_host(spark, tiny_pieces, small_partitions):
    def make_page(host: str, page_num: int, *lines: str) -> dict:
        return {
            "url": f"https://{host}.example/{page_num}",
            "text": "\n".join([f"story {page_num}", "", *lines]),
        }

    large_site = [
        make_page(
            "large", i, " Menu\r", *["at the ratio"] * (i < 4), *["above"] * (i < 5)
        )
        for i in range(40)
    ]
    other_site = [make_page("other", i, *["Menu"] * 9 * (i == 0)) for i in range(5)]
    small_site = [make_page("small", i, "Footer") for i in range(2)]
    long_pages = [make_page("long", i, *map(str, range(30_000))) for i in range(3)]
    edge_cases = [
        {"url": url, "text": text}
        for url in (None, "", "https://odd.example/")
        for text in EDGE_CASE_TEXTS
    ]
    rows = large_site + other_site + small_site * 5 + long_pages + edge_cases
    result = remove_boilerplate(
        with_conflicting_columns(create_df(spark, PAGES, rows).repartition(3))
    )
    actual = collect_sorted_rows(
        result.select("url", "text", "n_lines", "n_dropped", "lines")
    )
    assert {row.pop("lines") for row in actual} == {"mine"}
    assert_same_rows(actual, brute_force_boilerplate(rows))
    text_by_url = {row["url"]: row["text"] for row in actual}
    assert text_by_url[large_site[0]["url"]] == "story 0\n\nat the ratio"
    assert all(
        text_by_url[row["url"]] == row["text"] for row in other_site + small_site
    )


def test_empty_input(spark):
    assert remove_boilerplate(create_df(spark, PAGES, [])).count() == 0


def test_query_matches_brute_force(spark):
    pages = queries.read_table(spark, data_dir("sf0.1"), "pages").select(
        "url", page_text("html").alias("text")
    )
    result = queries.site_boilerplate(spark, data_dir("sf0.1"))
    assert_scalable_plan(result)
    actual = collect_sorted_rows(result.select("url", "text", "n_lines", "n_dropped"))
    assert_same_rows(actual, brute_force_boilerplate(collect_sorted_rows(pages)))
    assert any(row["n_dropped"] for row in actual)
