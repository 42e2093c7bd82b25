"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from postroom.llm.documents import nest_row
from postroom.operators.skew import KeySplit
from postroom.sources.folders import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def host_of(url: Column | str) -> Column:
    """Extract the lowercase hostname without user info or port. Return an empty string if the URL is null or has no host."""
    return coalesce(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.strip()) >> 1


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    blank_hashes = {_line_hash("")}
    hashes = [
        list(set(map(_line_hash, (text.as_py() or "").split("\n"))) - blank_hashes)
        for text in texts
    ]
    return pa.array(hashes, pa.list_(pa.int64()))


def _remove_lines(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
    def clean_text(text: str | None, hashes: set[int]) -> tuple[str | None, int, int]:
        lines = text.split("\n") if text else []
        content_lines = [line for line in lines if _line_hash(line) not in hashes]
        return (
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        )

    cleaned = [
        clean_text(text.as_py(), set(hashes.as_py() or ()))
        for text, hashes in zip(texts, unwanted)
    ]
    return pa.array(
        cleaned,
        pa.struct(
            {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        ),
    )


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Return each boilerplate `line` hash per `host`, with its page count (`pages`) and the host's total (`host_pages`)."""
    host_pages_df = pages.select(
        host_of("url").alias("host"), xxhash64("url").alias("page"), "text"
    ).filter("host != ''")
    host_totals_df = host_pages_df.groupBy("host").agg(
        count_distinct("page").alias("host_pages")
    )
    hashes = arrow_udf(_distinct_line_hashes, "array<long>")("text")
    lines_df = host_pages_df.select("host", "page", explode_outer(hashes).alias("line"))
    line_counts_df = lines_df.groupBy("host", "line").agg(
        count_distinct("page").alias("pages")
    )
    repeated_df = line_counts_df.filter(
        col("line").isNotNull() & (col("pages") >= min_pages)
    )
    frequencies_df = KeySplit(host_pages_df, ["host"]).join(
        repeated_df, host_totals_df, salt="line"
    )
    return frequencies_df.filter(col("pages") / col("host_pages") > max_ratio)


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the pages with the same `url` host.

    A line must also appear on at least `min_pages` pages, so that small sites keep their content. Each line counts once
    per distinct `url`, regardless of duplicate lines or rows. Lines exactly at the ratio are kept. Lines are split on
    line feeds and compared with surrounding whitespace stripped; blank lines are kept.

    Returns each row with its `host`, `n_lines` and `n_dropped`. Pages without a host keep all their lines. Null or
    empty text is unchanged and counts as zero lines; empty input gives empty output. `pages` is read twice.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("the ratio must be above 0 and at most 1")
    # Each collected list is bounded regardless of host size: it is shorter than the average lines per page / max_ratio.
    boilerplate_df = (
        find_boilerplate_lines(pages, max_ratio, min_pages)
        .groupBy("host")
        .agg(collect_list("line").alias("lines"))
    )
    df = nest_row(
        pages,
        "host",
        "n_lines",
        "n_dropped",
        host=host_of("url"),
        salt=xxhash64("url", "text"),
    )
    df = KeySplit(df, ["host"]).join(
        df, materialize(boilerplate_df, "boilerplate"), "salt", "left"
    )
    remove_lines_udf = arrow_udf(
        _remove_lines, "text string, n_lines long, n_dropped long"
    )
    df = df.withColumn("cleaned", remove_lines_udf("row.text", "lines"))
    df = df.withColumn("row", col("row").withField("text", col("cleaned.text")))
    return df.select("row.*", "host", "cleaned.n_lines", "cleaned.n_dropped")
