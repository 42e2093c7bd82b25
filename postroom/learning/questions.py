"""Train on a hosted model's logged replies to route questions and extract search filters without calling it."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    to_date,
    transform,
    trunc,
    try_element_at,
    try_to_timestamp,
    when,
    year,
)

from postroom.functions.arrays import non_null_array
from postroom.functions.text import is_non_empty, null_to_empty, strip_whitespace
from postroom.functions.times import to_utc_date, parse_iso_date
from postroom.learning.classifier import QUESTION_BUCKETS, Classifier, with_features
from postroom.learning.terms import prefix_term, unigrams_and_bigrams
from postroom.operators.retrieval import SEMANTIC_FIRST, STRATEGIES
from postroom.operators.routing import extract_criteria
from postroom.schemas import SEARCH_CRITERIA
from postroom.sources.folders import materialize

HOLDOUT_MODULUS = 4

# Each bound of a date range is learned as a rule: a day offset from an anchor date, or this value if unbounded.
_OPEN_BOUND = "open"

_DATE_MENTION_PATTERN = r"(?i)\b(?:\d{4}-\d\d-\d\d|\d\d? (?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))"
_TOKEN_PATTERN = r"[\p{L}\p{N}%_@](?:\S*[\p{L}\p{N}%_@])?"
_CONTEXT_OFFSETS = {"earlier": -2, "before": -1, "after": 1}


def _with_holdout_flag(questions: DataFrame) -> DataFrame:
    return questions.withColumn("held_out", col("question_id") % HOLDOUT_MODULUS == 0)


def _with_prediction(
    rows: DataFrame, output_col: str, terms: Column, label: Column, default: str
) -> DataFrame:
    """Train a classifier on the terms of the non-holdout rows and add its predicted label to every row."""
    features_df = materialize(
        with_features(rows, terms, *rows.columns, buckets=QUESTION_BUCKETS), "features"
    )
    classifier = Classifier(
        features_df.filter(~col("held_out")), label, default, discriminative=True
    )
    return classifier.with_prediction(features_df, output_col).drop("features")


def learn_question_router(questions: DataFrame) -> DataFrame:
    """Predict each question's strategy from its text alone and return it alongside the hosted model's choice."""
    reply = strip_whitespace("strategy_reply")
    known_strategy = when(reply.isin(*STRATEGIES), reply).alias("known_strategy")
    rows = _with_holdout_flag(
        questions.select("question_id", "message", known_strategy)
    )
    routed_df = _with_prediction(
        rows,
        "guess",
        unigrams_and_bigrams("message"),
        col("known_strategy"),
        SEMANTIC_FIRST,
    )
    predicted = (
        when(is_non_empty("message"), col("guess"))
        .otherwise(SEMANTIC_FIRST)
        .alias("predicted")
    )
    return routed_df.select("question_id", "held_out", "known_strategy", predicted)


def _extract_dates() -> Column:
    """Extract dates like 2024-01-08 or 8 Jan. A date without a year resolves to its latest occurrence up to `today`."""
    today = col("today")

    def parse_date(text: Column) -> Column:
        this_year = try_to_timestamp(
            concat_ws(" ", text, year(today)), lit("d MMM yyyy")
        ).cast("date")
        return coalesce(
            parse_iso_date(text),
            when(this_year <= today, this_year),
            add_months(this_year, -12),
        )

    return array_compact(
        transform(
            regexp_extract_all("message", lit(_DATE_MENTION_PATTERN), 0), parse_date
        )
    )


def _anchor_dates() -> dict[str, Column]:
    """Return the anchor dates that a range bound can be offset from."""
    month = trunc("today", "month")
    mentioned_anchors = {
        "first": get("days", 0),
        "last": try_element_at("days", lit(-1)),
    }
    week_anchors = {"today": col("today"), "week": trunc("today", "week")}
    return (
        mentioned_anchors
        | week_anchors
        | {"month": month, "month_before": add_months(month, -1)}
    )


def _with_date_rule(rows: DataFrame, end: str) -> DataFrame:
    """Add the inferred anchor:offset rule, such as week:-7, for one bound of the logged date range.

    Every anchor matches the date at some offset. Choose the rule with the highest support among questions with the
    same wording, breaking ties by overall support.
    """
    bound_date = col(f"known.{end}")
    anchors = _anchor_dates()
    rules = non_null_array(
        *[
            concat(lit(f"{name}:"), datediff(bound_date, anchor))
            for name, anchor in anchors.items()
        ]
    )
    train_df = rows.filter(~col("held_out"))
    candidates_df = train_df.select(
        "question_id", "wording", posexplode(rules).alias("place", "rule")
    )
    wording_counts_df = candidates_df.groupBy("wording", "rule").agg(
        count("*").alias("alike")
    )
    support_df = wording_counts_df.join(
        wording_counts_df.groupBy("rule").agg(F.sum("alike").alias("all")), "rule"
    )
    best_rule = max_by("rule", struct("alike", "all", -col("place"))).alias(
        f"{end}_rule"
    )
    return rows.join(
        candidates_df.join(support_df, ["wording", "rule"])
        .groupBy("question_id")
        .agg(best_rule),
        "question_id",
        "left",
    )


def _with_date_range(rows: DataFrame) -> DataFrame:
    def resolve_rule(rule: Column) -> Column:
        rule_anchor = substring_index(rule, ":", 1)
        offset = substring_index(rule, ":", -1).try_cast("int")
        return (
            coalesce(
                *[
                    when(rule_anchor == name, anchor)
                    for name, anchor in _anchor_dates().items()
                ]
            )
            + offset
        )

    bounds = ("from_date", "to_date")
    masked_df = rows.withColumn(
        "wording", regexp_replace("message", _DATE_MENTION_PATTERN, " someday ")
    )
    labeled_df = reduce(_with_date_rule, bounds, masked_df)
    label = when(
        isnotnull("known"),
        concat_ws(" ", *[coalesce(f"{end}_rule", lit(_OPEN_BOUND)) for end in bounds]),
    )
    predictions_df = _with_prediction(
        labeled_df,
        "rules",
        unigrams_and_bigrams("wording"),
        label,
        f"{_OPEN_BOUND} {_OPEN_BOUND}",
    )
    return predictions_df.withColumns(
        {end: resolve_rule(split("rules", " ")[i]) for i, end in enumerate(bounds)}
    )


def _extract_senders(rows: DataFrame) -> DataFrame:
    """Tag tokens by word shape and context, and return each question's first sender token and first domain token."""

    def with_context(token: Column, position: Column) -> Column:
        context = [
            lower(get("tokens", position + offset)).alias(name)
            for name, offset in _CONTEXT_OFFSETS.items()
        ]
        return struct(token.alias("token"), position.alias("place"), *context)

    tokenized_df = rows.withColumn(
        "tokens", regexp_extract_all("message", lit(_TOKEN_PATTERN), 0)
    )
    tokens_df = tokenized_df.select(
        "question_id", "held_out", "known", inline(transform("tokens", with_context))
    )
    token = col("token")
    roles = ("sender", "sender_domain")
    word_shape = regexp_replace(regexp_replace(token, r"\p{L}+", "a"), r"\p{N}+", "9")
    features = {
        "token": lower(token),
        "form": word_shape,
        "before": col("before"),
        "after": col("after"),
        "two_before": concat_ws(" ", "earlier", "before"),
        "around": concat_ws(" ", "before", lit("_"), "after"),
        "before_form": concat_ws(" ", "before", word_shape),
    }
    terms = array(*[prefix_term(prefix, term) for prefix, term in features.items()])
    known_roles = [
        when(lower(token) == lower(col("known")[role]), role) for role in roles
    ]
    label = when(isnotnull("known"), coalesce(*known_roles, lit("other")))
    tagged_df = _with_prediction(tokens_df, "role", terms, label, "other")
    first_tokens = [
        min_by(token, when(col("role") == role, col("place"))).alias(role)
        for role in roles
    ]
    return tagged_df.groupBy("question_id").agg(*first_tokens)


def learn_criteria_extraction(
    questions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Predict each question's five search criteria from its text, with dates relative to `as_of` or else `asked_at`.

    `agrees` is true when all five match the hosted model's, ignoring case, and null when that model's reply was
    missing or unparseable. Its mean over the holdout set estimates the accuracy.
    """
    has_valid_reply = isnotnull("criteria_reply") & ~col("parse_failed")
    logged_df = extract_criteria(_with_holdout_flag(questions)).withColumn(
        "message", null_to_empty("message")
    )
    logged_df = logged_df.withColumn(
        "today", lit(to_utc_date(as_of)) if as_of else to_date("asked_at")
    )
    known_criteria = when(has_valid_reply, struct(*SEARCH_CRITERIA)).alias("known")
    dates = _extract_dates().alias("days")
    rows = materialize(
        logged_df.select(
            "question_id", "held_out", "message", "today", known_criteria, dates
        ),
        "logged-criteria",
    )

    importance_label = when(
        isnotnull("known"),
        coalesce(col("known.is_important").cast("string"), lit("any")),
    )
    predictions_df = _with_prediction(
        _with_date_range(rows),
        "flag",
        unigrams_and_bigrams("message"),
        importance_label,
        "any",
    )
    predictions_df = predictions_df.withColumn(
        "is_important", col("flag").try_cast("boolean")
    )

    def normalize_criteria(prefix: str) -> Column:
        return array(
            *[
                lower(null_to_empty(col(prefix + name).cast("string")))
                for name in SEARCH_CRITERIA
            ]
        )

    agrees = when(
        isnotnull("known"), normalize_criteria("") == normalize_criteria("known.")
    ).alias("agrees")
    return predictions_df.join(_extract_senders(rows), "question_id", "left").select(
        "question_id", "held_out", *SEARCH_CRITERIA, agrees
    )
