"""Query plan tests under large-table conditions: no automatic broadcast and too many keys for an IN filter."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postroom.operators import briefing, prefilter, similarity
from postroom.queries import AS_OF, mailboxes, search
from postroom.schemas import EMAIL_INDEX, SEARCH_REQUESTS
from postroom.session import settings
from postroom.sources.tables import Tables
from tests.samples import ago, make_index_row, make_search_request
from tests.support import collect_column, data_dir, create_df, get_query_plan


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "MAX_LISTED_KEYS", 0)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9000",
        },
    ):
        yield Tables(spark, data_dir("sf0.01"))


def assert_filtered_before_shuffle(df: DataFrame, text_column: str) -> None:
    lines = get_query_plan(df, "simple").splitlines()
    depths = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]
    scan_indices = [
        idx
        for idx, line in enumerate(lines)
        if re.search(rf"FileScan parquet \[[^\]]*\b{text_column}#", line)
    ]
    assert scan_indices
    for idx in scan_indices:
        while not re.search("LeftSemi|Exchange", lines[idx]):
            idx = max(
                prev_idx for prev_idx in range(idx) if depths[prev_idx] < depths[idx]
            )
        assert "BroadcastHashJoin" in lines[idx] and "LeftSemi" in lines[idx]


@pytest.mark.parametrize(
    "query, text_column",
    [
        (mailboxes.recent_mail_listing, "payload"),
        (search.draft_replies, "body"),
    ],
)
def test_text_column_scans_are_filtered_before_shuffle(
    spark, tables, query, text_column
):
    assert_filtered_before_shuffle(query(spark, tables.folder), text_column)


def test_briefing_parses_only_required_replies(tables):
    result_df = briefing.morning_briefing(
        tables["email_index"], tables["sentiment_replies"], tables["app_users"], AS_OF
    )
    assert_filtered_before_shuffle(result_df, "reply")
    assert get_query_plan(result_df, "simple").count("email_index.parquet") == 1


@pytest.mark.parametrize("size", [100, 3000])
def test_hybrid_search_pair_count_depends_on_k_not_mailbox_size(spark, size):
    shared_embedding = {"body_embedding": [1.0, 0.0]}
    emails = [
        make_index_row(
            f"e{n:04}", ago(minutes=-n), is_important=n % 2 == 0, **shared_embedding
        )
        for n in range(size)
    ]
    requests_df = create_df(
        spark,
        SEARCH_REQUESTS,
        [make_search_request(1, is_important=True, query_embedding=[1.0, 0.0])],
    )
    pairs_df = similarity.best_matching_pairs(
        create_df(spark, EMAIL_INDEX, emails), requests_df, 5, 0.1, lit(True)
    )
    assert collect_column(pairs_df, "email_id") == [
        f"e{n:04}" for n in range(size - 10, size, 2)
    ]
