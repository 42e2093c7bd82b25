"""Tests for jobs that call a model or parse its replies. All questions, chat turns and replies are synthetic."""

import json
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from postroom import schemas
from postroom.models import inference
from postroom.operators import sentiment, writing
from postroom.operators.briefing import NO_MAIL_BRIEFING
from postroom.plans.answering import answer_by_strategy
from postroom.queries import briefings, search, search_sql
from postroom.session import settings
from postroom.sources.tables import Tables
from tests.samples import (
    ago,
    make_index_row,
    make_chat_question,
    make_search_request,
    make_user,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    data_dir,
    evaluate,
    create_df,
    create_store,
    collect_sorted_rows,
    query_duckdb,
    write_tables,
)


@pytest.fixture
def echo():
    """Return a stub model that echoes its prompts and fails the whole batch if any contains "break down"."""

    def model(batch):
        if any("break down" in prompt for prompt in batch):
            raise TimeoutError("no reply")
        return batch

    return model


def make_questions_df(spark, reply_column, replies):
    return create_df(
        spark,
        schemas.CHAT_QUESTIONS,
        [
            make_chat_question(n, **{reply_column: text})
            for n, text in enumerate(replies)
        ],
    )


def collect_results_by_reply(result_df, replies, *columns) -> dict:
    return {
        reply: tuple(row[name] for name in columns)
        for reply, row in zip(replies, collect_sorted_rows(result_df, "question_id"))
    }


def test_failing_prompt_does_not_fail_rest_of_batch(spark, echo):
    prompts_df = create_df(
        spark,
        {"prompt": "string"},
        [{"prompt": p} for p in ("a", "break down", " ", None, "a", "b")],
    )
    replies_df = prompts_df.coalesce(1).select(
        "prompt", inference.generate(prompts_df.prompt, echo).alias("reply")
    )
    assert {
        row.prompt: row.reply and tuple(row.reply) for row in replies_df.collect()
    } == {
        "a": ("a", None),
        "b": ("b", None),
        "break down": (None, "TimeoutError: no reply"),
        " ": (None, "the model gave no text"),
        None: None,
    }


def test_embed_chunked_accepts_custom_model_and_tokenizer(spark):
    class CharTokenizer:
        encode, decode = staticmethod(list), staticmethod("".join)

    def embed(text):
        return inference.embed_chunked(
            text,
            lambda chunks: [[len(chunk)] for chunk in chunks],
            CharTokenizer(),
            size=4,
        )

    assert evaluate(spark, embed, ["abcde"]) == [
        {"token_count": 5, "chunk_count": 2, "vector": [2.5]}
    ]


def test_consecutive_prompt_failures_are_not_treated_as_outage(spark, echo):
    prompts = [f"break down {n}" for n in range(40)] + [f"fine {n}" for n in range(260)]
    prompts_df = create_df(
        spark, {"prompt": "string"}, [{"prompt": prompt} for prompt in prompts]
    ).coalesce(1)
    assert (
        prompts_df.select(
            inference.generate(prompts_df.prompt, echo)["text"].alias("text")
        )
        .dropna()
        .count()
        == 260
    )


def test_sentiment_scoring_uses_only_latest_reply(spark):
    fallback = ("neutral", 0.5, "😐", True)
    expected_by_reply = {
        '{"sentiment": "positive", "score": 1, "emoji": 5}': (
            "positive",
            1.0,
            None,
            False,
        ),
        '{"sentiment": "positive", "score": 1e-1, "emoji": ""}': (
            "positive",
            0.1,
            "",
            False,
        ),
        '{"sentiment": "positive", "score": "0.9"}': fallback,
        '{"sentiment": "positive", "score": true}': fallback,
        '{"sentiment": "positive", "score": [1]}': fallback,
        '{"sentiment": "positive", "score": 1.01}': fallback,
        None: fallback,
    }
    earlier_reply = '{"sentiment": "negative", "score": 0.9}'
    replies = [
        {"reply_id": 2 * n + offset, "email_id": str(n), "reply": reply}
        for n, latest_reply in enumerate(expected_by_reply)
        for offset, reply in enumerate([earlier_reply, latest_reply])
    ]
    emails_df = create_df(
        spark,
        {"email_id": "string"},
        [{"email_id": str(n)} for n in range(len(expected_by_reply))],
    )
    scored_df = sentiment.score_sentiment(
        emails_df, create_df(spark, schemas.SENTIMENT_REPLIES, replies)
    )
    assert [row[1:] for row in sorted(scored_df.collect())] == list(
        expected_by_reply.values()
    )


def test_sentiment_backfill_replaces_all_fallbacks_and_nothing_else(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    index_df = tables["email_index"]
    replies_df = tables["sentiment_replies"]
    backfill_df = briefings.fill_sentiment_gaps(spark, tables.folder)
    assert collect_column(backfill_df, "email_id") == collect_column(
        sentiment.score_sentiment(index_df, replies_df).filter("is_fallback"),
        "email_id",
    )
    assert (
        sentiment.score_sentiment(index_df, replies_df.unionByName(backfill_df))
        .filter("is_fallback")
        .isEmpty()
    )
    assert (
        len(set(collect_column(replies_df.unionByName(backfill_df), "reply_id")))
        == replies_df.count() + backfill_df.count()
    )
    assert_same_rows(
        collect_sorted_rows(
            sentiment.infer_missing_sentiment(
                index_df.repartition(5), replies_df.repartition(3)
            )
        ),
        collect_sorted_rows(backfill_df),
    )


def test_sources_fill_prompt_budget_remaining_after_chat_history(spark, tmp_path, echo):
    emails = [
        make_index_row(f"e{n:02}", ago(hours=n), body="x" * 400) for n in range(60)
    ]
    questions = [
        make_chat_question(n, strategy_reply="FILTER_FIRST", conv_id=n)
        for n in range(3)
    ]
    turns = [{"conv_id": n, "turn": 1, "content": "y" * 3000 * n} for n in range(3)]
    store = create_store(
        spark, tmp_path, email_index=emails, chat_questions=questions, chat_turns=turns
    )
    result_df = answer_by_strategy(
        store.tables["chat_questions"],
        store.tables["chat_turns"],
        store,
        echo,
        budget=5000,
    )
    prompts = collect_column(result_df, "answer", "question_id")
    assert (
        all(4500 < len(prompt) <= 5000 for prompt in prompts[:2])
        and "y" * 6000 in prompts[2]
    )
    for prompt, source_count in zip(prompts, [9, 3, 0]):
        assert (
            prompt.count("\nText: ") == source_count
            and f"{60 - source_count} more matching emails did not fit" in prompt
        )


def test_long_prompts_are_sent_untruncated_in_small_batches(spark):
    def report_sizes(batch):
        return [f"{len(prompt)} {len(batch)}" for prompt in batch]

    lengths = [400_000 + n for n in range(20)] + [3_000_000]
    prompts_df = create_df(
        spark, {"prompt": "string"}, [{"prompt": "x" * length} for length in lengths]
    ).coalesce(1)
    replies = collect_column(
        prompts_df.select(
            inference.generate(prompts_df.prompt, report_sizes)["text"].alias("text")
        ),
        "text",
    )
    batch_size_by_length = dict(map(int, reply.split()) for reply in replies)
    assert (
        sorted(batch_size_by_length) == lengths
        and max(batch_size_by_length.values()) == 5
        and batch_size_by_length[3_000_000] == 1
    )


def test_worker_memory_is_bounded_regardless_of_prompt_count(spark, tmp_path):
    def report_allocated_bytes(batch):
        return [str(pa.total_allocated_bytes())] * len(batch)

    questions = [make_chat_question(n, f"{n} {'x' * 300_000}") for n in range(200)]
    store = create_store(spark, tmp_path, chat_questions=questions)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = answer_by_strategy(
            store.tables["chat_questions"],
            store.tables["chat_turns"],
            store,
            report_allocated_bytes,
        )
        allocated_bytes = list(map(int, collect_column(result_df, "answer")))
    assert len(allocated_bytes) == 200 and max(allocated_bytes) < 40_000_000


@pytest.fixture
def busy_morning(spark, tmp_path):
    emails = [
        make_index_row(
            f"e{n:02}",
            ago(minutes=n),
            is_important=True,
            subject="Deadline " + "!" * 70,
        )
        for n in range(31)
    ]
    negative_reply = json.dumps({"sentiment": "negative", "score": 0.9})
    replies = [
        {"reply_id": n, "email_id": f"e{n:02}", "reply": negative_reply}
        for n in (0, 1, 2, 25)
    ]
    important_intent = '{"intent": "IMPORTANT"}'
    questions = [
        make_chat_question(1, "GOOD MORNING!"),
        make_chat_question(2, "what do I\nneed to know", intent_reply=important_intent),
        make_chat_question(3, "break down", intent_reply=important_intent),
        make_chat_question(4, "briefing", user_id=None),
    ]
    requests = [
        make_search_request(
            request_id,
            intent="IMPORTANT",
            followup=f"reply to email 2 saying {instruction}",
        )
        for request_id, instruction in enumerate(["yes", "break down"])
    ]
    rows_by_table = {
        "email_index": emails,
        "sentiment_replies": replies,
        "chat_questions": questions,
        "search_requests": requests,
    }
    return Tables(
        spark,
        write_tables(
            tmp_path, app_users=[make_user("ann"), make_user("bob")], **rows_by_table
        ),
    )


def test_briefing_includes_expected_facts(spark, busy_morning):
    ann, bob = collect_sorted_rows(
        briefings.morning_briefing(spark, busy_morning.folder)
    )
    assert ann["tips"] == ["many_urgent", "negative_mail", "high_volume"]
    assert [len(subject) for subject in ann["action_subjects"]] == [60] * 3
    for fact in (
        "January 25, 2024",
        "31 new",
        "31 urgent",
        "shop@store.example (31)",
        "3 negative",
        "Deadline",
    ):
        assert fact in ann["briefing"]
    assert (bob["tips"], bob["briefing"]) == ([], NO_MAIL_BRIEFING)


def test_draft_has_either_text_or_error(spark, busy_morning, echo):
    succeeded, failed = collect_sorted_rows(
        search.draft_replies(spark, busy_morning.folder, model=echo)
    )
    assert succeeded["error"] is None and all(
        text in succeeded["draft"] for text in ("yes", "shop@", "Deadline", "Hello")
    )
    assert (failed["draft"], failed["error"]) == (None, "TimeoutError: no reply")


@pytest.mark.parametrize(
    "query", [search.build_plain_contexts, search.build_triage_contexts]
)
def test_context_excerpts_are_numbered_in_rank_order(spark, query):
    for row in collect_sorted_rows(query(spark, data_dir("sf0.01"))):
        remaining = row["context"]
        for rank, excerpt in enumerate(row["excerpts"], 1):
            for substring in (f"Email {rank}\n", excerpt):
                remaining = remaining[remaining.index(substring) + len(substring) :]
        assert remaining.count("Suggestion") == row.get("suggestion_count", 0)
        assert row["excerpts"] or "Nothing was found" in remaining


def test_summaries_use_full_body(spark):
    body = "The report is done. " * 2000 + "Could you sign the report immediately?"
    index_df = create_df(
        spark,
        schemas.EMAIL_INDEX,
        [
            make_index_row("long", body=body),
            make_index_row("void", body=None, subject=None),
        ],
    )
    long_row, empty_row = collect_sorted_rows(
        writing.summarize_messages(
            index_df, create_df(spark, schemas.SENTIMENT_REPLIES, [])
        )
    )
    assert (long_row["action_points"], long_row["urgency"]) == (
        ["Could you sign the report immediately?"],
        "high",
    )
    assert 0 < len(long_row["summary"]) < 100
    assert empty_row["summary"] and (
        empty_row["action_points"],
        empty_row["urgency"],
        empty_row["sentiment"],
    ) == ([], "low", "neutral")


def test_summaries_handle_plain_text_replies_and_model_errors(spark, echo):
    emails = [
        make_index_row("failed", body="break down"),
        make_index_row("prose", is_important=True),
    ]
    index_df = create_df(spark, schemas.EMAIL_INDEX, emails)
    replies_df = create_df(spark, schemas.SENTIMENT_REPLIES, [])
    failed_row, plain_text_row = collect_sorted_rows(
        writing.summarize_messages(index_df, replies_df, echo)
    )
    assert (failed_row["summary"], failed_row["error"]) == (
        None,
        "TimeoutError: no reply",
    )
    assert plain_text_row["summary"].endswith("Hello") and (
        plain_text_row["urgency"],
        plain_text_row["error"],
    ) == ("high", None)


def test_selected_email_summaries_match_full_index_summaries(spark):
    folder = data_dir("sf0.01")
    summaries = {
        row["email_id"]: row
        for row in collect_sorted_rows(
            briefings.summarize_messages(spark, folder).drop("user_id")
        )
    }
    selected_emails = [
        row
        for row in query_duckdb(folder, search_sql.PICKED_EMAILS)
        if row["action"] == "summarize"
    ]
    expected = [
        {"request_id": row["request_id"]} | summaries[row["email_id"]]
        for row in selected_emails
    ]
    assert selected_emails and all(
        row["summary"] and not row["error"] for row in summaries.values()
    )
    assert_same_rows(
        collect_sorted_rows(search.summarize_picked_emails(spark, folder)), expected
    )
