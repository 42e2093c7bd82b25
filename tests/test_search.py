import random

import pytest

from postroom.operators import filters, prefilter, retrieval, similarity
from postroom.operators.blocks import Cosine, top_k_candidate_pairs
from postroom.queries import AS_OF, search, search_sql
from postroom.schemas import EMAIL_INDEX, SEARCH_REQUESTS
from postroom.session import settings
from tests.samples import ago, make_index_row, make_search_request
from tests.support import (
    assert_same_rows,
    collect_column,
    data_dir,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    query_duckdb,
    write_tables,
)

RIGHT, UP = [1.0, 0.0], [0.0, 1.0]


def tables(spark, emails, requests):
    return create_df(spark, EMAIL_INDEX, emails), create_df(
        spark, SEARCH_REQUESTS, requests
    )


def collect_hits(hits_df) -> list[tuple]:
    return [
        (row["email_id"], round(row["similarity"], 6))
        for row in collect_sorted_rows(hits_df, "request_id", "rank")
    ]


def test_vector_searches_rank_hits_by_similarity(spark):
    emails = [
        make_index_row("A", subject_embedding=RIGHT, body_embedding=UP),
        make_index_row("B", subject_embedding=UP, body_embedding=RIGHT),
        make_index_row("C", subject_embedding=[], body_embedding=None),
        make_index_row(
            "of another user",
            user_id="bob",
            subject_embedding=RIGHT,
            body_embedding=RIGHT,
        ),
        make_index_row("nobody's", user_id=None, body_embedding=RIGHT),
    ]
    input_dfs = tables(
        spark,
        emails,
        [
            make_search_request(1, query_embedding=RIGHT),
            make_search_request(2, user_id=None, query_embedding=RIGHT),
        ],
    )
    assert collect_hits(similarity.semantic_search(*input_dfs)) == [
        ("B", 0.7),
        ("A", 0.3),
        ("C", 0.0),
    ]
    assert collect_hits(similarity.hybrid_search(*input_dfs)) == [
        ("B", 0.7),
        ("A", 0.3),
    ]
    assert collect_hits(similarity.nearest_bodies(*input_dfs)) == [
        ("B", 1.0),
        ("A", -0.414),
    ]


@pytest.mark.parametrize(
    "run",
    [similarity.semantic_search, similarity.hybrid_search, similarity.nearest_bodies],
)
def test_dimension_mismatch_raises_only_when_vectors_are_compared(spark, run):
    emails = [
        make_index_row("narrow", body_embedding=RIGHT),
        make_index_row("wide", user_id="bob", body_embedding=[1.0, 0.0, 0.0]),
    ]
    request_3d = make_search_request(2, user_id="bob", query_embedding=[1.0, 0.0, 0.0])
    hits_df = run(
        *tables(
            spark, emails, [make_search_request(1, query_embedding=RIGHT), request_3d]
        )
    )
    assert collect_column(hits_df, "email_id") == ["narrow", "wide"]
    with pytest.raises(Exception, match="unequal length"):
        run(*tables(spark, emails, [request_3d | {"user_id": "ann"}])).collect()


@pytest.mark.parametrize(
    "listed, words, way",
    [(60, 1, ["In(user_id"]), (5, 99, ["Broadcast"]), (5, 1, ["Broadcast"])],
)
def test_index_prefilter_strategy_depends_on_requesting_user_count(
    spark, monkeypatch, listed, words, way
):
    monkeypatch.setattr(prefilter, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    folder = data_dir("sf0.01")
    hits_df = search.semantic_search(spark, folder)
    assert [
        fragment
        for fragment in ("In(user_id", "Broadcast")
        if fragment in get_query_plan(hits_df)
    ] == way
    assert_same_rows(
        collect_sorted_rows(hits_df), query_duckdb(folder, search_sql.SEMANTIC_HITS)
    )


def test_period_bounds(spark):
    timestamps = {
        "week old": ago(days=7),
        "older": ago(days=7, microseconds=1),
        "now": AS_OF,
        "tonight": ago(hours=-11),
    }
    emails = [
        make_index_row(email_id, sent_at) for email_id, sent_at in timestamps.items()
    ] + [make_index_row("undated", None)]
    requests = [
        make_search_request(n, period=period)
        for n, period in enumerate(["last_week", "today", "Today", "2024-01-25", ""])
    ]
    hits_df = filters.messages_in_period(*tables(spark, emails, requests), AS_OF)
    assert collect_column(hits_df, "email_id", "request_id", "rank") == [
        "now",
        "week old",
        "tonight",
        "now",
    ]


def test_criteria_filter_prunes_embedding_and_body_columns(spark):
    plan = get_query_plan(search.filter_by_criteria(spark, data_dir("sf0.001")))
    assert "embedding" not in plan and "body" not in plan


def test_criteria_filter_shuffles_each_input_once_without_reshuffling_matches(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_query_plan(
                search.filter_by_criteria(spark, data_dir("sf0.001")), "simple"
            ).count("Exchange")
            == 2
        )


@pytest.fixture(scope="module")
def tied_mail(spark, tmp_path_factory):
    """Write tables with low-cardinality columns so that tie-breaking and null handling determine nearly every rank."""
    choice = random.Random(5).choice
    users = ["ann"] * 5 + ["bob", "", None]
    vectors = [RIGHT, UP, [0.5, 0.5], [-1.0, 0.25], [0.0, 0.0], [], None]
    senders = ["a@x.example", "A@X.example", "b_c@y.example", "", None]
    timestamps = [
        AS_OF,
        ago(hours=12),
        ago(hours=12, microseconds=1),
        ago(days=7),
        ago(days=-1),
        None,
    ]
    dates = [None, None, AS_OF.date(), ago(days=1).date()]
    emails = [
        make_index_row(
            f"e{n}",
            choice(timestamps),
            user_id=choice(users),
            sender=choice(senders),
            sender_domain=choice(senders),
            is_important=choice([True, False, False, None]),
            subject=choice(
                ["Problem: URGENT issue", "Tissue " + "😀" * 60, "Hi", "Hi", None]
            ),
            subject_embedding=choice(vectors),
            body_embedding=choice(vectors),
        )
        for n in range(120)
    ]
    requests = [
        make_search_request(
            n,
            user_id=choice([*users, "unknown"]),
            strategy=choice([*retrieval.STRATEGIES, "hybrid", None]),
            sender=choice([None, None, "", "A@", "_c%Y"]),
            sender_domain=choice([None, None, None, "%"]),
            from_date=choice(dates),
            to_date=choice(dates),
            is_important=choice([None, None, True, False]),
            intent=choice(
                ["IMPORTANT", "SPECIFIC_DATE", "TEMPORAL", "SEMANTIC", "HYBRID", None]
            ),
            period=choice(["today", "yesterday", "last_week", "important", "", None]),
            specific_date=choice(
                ["2024-01-25", "2024-01-18", "2024-1-25", "last_week", "", None]
            ),
            query_embedding=choice(vectors),
        )
        for n in range(150)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tied"), email_index=emails, search_requests=requests
    )


TIE_BREAK_REFERENCE_SQL = {
    search.hybrid_search: search_sql.HYBRID_HITS,
    search.retrieve_by_strategy: search_sql.STRATEGY_HITS,
    search.retrieve_by_intent: search_sql.INTENT_HITS,
    search.temporal_plus_semantic: search_sql.TIME_THEN_NEAREST_HITS,
    search.keyword_alerts: search_sql.KEYWORD_ALERTS,
    search.triage_suggestions: search_sql.SUGGESTIONS,
    search.followup_actions: search_sql.FOLLOWUPS,
}


@pytest.mark.parametrize(
    "query", TIE_BREAK_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_ties_and_nulls_match_reference_with_skew_on_both_join_sides(
    spark, tied_mail, tiny_pieces, query
):
    assert_same_rows(
        collect_sorted_rows(query(spark, tied_mail)),
        query_duckdb(tied_mail, TIE_BREAK_REFERENCE_SQL[query]),
    )


def test_duplicate_vectors_yield_only_k_candidates_per_request(spark):
    emails = [
        make_index_row(f"e{n:03}", body_embedding=RIGHT) for n in reversed(range(300))
    ]
    index_df, requests_df = tables(
        spark,
        emails,
        [make_search_request(n, query_embedding=RIGHT) for n in range(300)],
    )
    members_df = similarity.as_members(index_df, requests_df, "body_embedding")
    pairs_df = top_k_candidate_pairs(
        similarity.as_probes(requests_df),
        members_df,
        ["user_id"],
        Cosine,
        {"body_embedding": 1.0},
        2,
    )
    assert dict(pairs_df.groupBy("email_id").count().collect()) == {
        "e000": 300,
        "e001": 300,
    }
