import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from postroom.operators.ranking import recency_sort_key, top_k
from postroom.operators.skew import HEAVY_ROWS_SETTING, KeySplit, RangeSplit
from postroom.schemas import EMAIL_INDEX
from postroom.session import settings
from tests.samples import ago, make_index_row
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture
def emails(spark):
    """Yield emails skewed toward one user, with a third of the timestamps null and another third identical."""
    rng = random.Random(1)
    timestamps = [None, ago(hours=3)]
    rows = [
        make_index_row(
            f"{rng.getrandbits(64):016x}",
            rng.choice([*timestamps, ago(seconds=rng.randrange(10**6))]),
            user_id=rng.choice(["busy"] * 8 + [f"user{n % 40}", None]),
        )
        for n in range(4000)
    ]
    with settings(spark, {HEAVY_ROWS_SETTING: "200"}):
        yield create_df(spark, EMAIL_INDEX, rows).select(
            "email_id", "user_id", "sent_at"
        )


def get_max_bucket_size(df) -> int:
    return max(
        Counter(
            (row["user_id"], row["_piece"]) for row in collect_sorted_rows(df)
        ).values()
    )


def test_salting_bounds_bucket_size_and_splits_only_skewed_keys(emails):
    salted_df = KeySplit(emails, ["user_id"]).scatter(emails, "email_id")
    assert get_max_bucket_size(salted_df) < 300
    assert salted_df.filter("user_id LIKE 'user%' AND _piece > 0").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, emails, how):
    lookup_rows = [
        {"user_id": user_id, "name": "x"}
        for user_id in ("busy", "busy", "user1", "absent", None)
    ]
    lookup_df = create_df(spark, {"user_id": "string", "name": "string"}, lookup_rows)
    joined_df = KeySplit(emails, ["user_id"]).join(emails, lookup_df, "email_id", how)
    assert_same_rows(
        collect_sorted_rows(joined_df),
        collect_sorted_rows(emails.join(lookup_df, "user_id", how)),
    )


def test_range_bucketing_splits_tied_and_null_timestamps(emails):
    assert (
        get_max_bucket_size(
            RangeSplit(emails, ["user_id"], recency_sort_key()).assign(emails)
        )
        < 450
    )


def test_row_numbers_are_consecutive_across_range_buckets(emails):
    with_user_df = emails.dropna(subset="user_id")
    split = RangeSplit(with_user_df, ["user_id"], recency_sort_key())
    counts_by_user, expected = Counter(), []
    for row in sorted(
        collect_sorted_rows(with_user_df),
        key=lambda r: (-r["sent_at"].timestamp() if r["sent_at"] else 0, r["email_id"]),
    ):
        counts_by_user[row["user_id"]] += 1
        expected.append(
            {"email_id": row["email_id"], "rank": counts_by_user[row["user_id"]]}
        )
    assert_same_rows(
        collect_sorted_rows(
            split.row_number(split.assign(with_user_df), "rank").select(
                "email_id", "rank"
            )
        ),
        expected,
    )


def test_top_k_applies_partial_limit_before_shuffle(emails):
    plan = get_query_plan(
        top_k(emails.repartition(3), ["user_id"], [desc("sent_at")], 5), "simple"
    )
    assert plan.index("hashpartitioning(user_id") < plan.index(
        "row_number(), 5, Partial"
    )
