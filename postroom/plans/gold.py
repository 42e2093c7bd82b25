"""Jobs that build the gold layer from the lake and publish it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from postroom.functions.times import timestamp_literal
from postroom.operators.quality import daily_quality_gate
from postroom.operators.rollups import daily_summary
from postroom.sources.folders import materialize
from postroom.sources.reporting import ReportingTable
from postroom.sources.store import Store


def _filter_by_dates(bronze: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter on literal dates for predicate pushdown. The collected list grows with the date range, not mail volume."""
    return bronze.filter(
        col("email_date").isin(
            [row.email_date for row in dates.select("email_date").collect()]
        )
    )


def build_gold(store: Store, until: datetime | None = None) -> DataFrame:
    """Build daily summaries, optionally from only the rows processed before `until`, and return the full gold layer."""
    bronze = store.lake.read()
    if until is not None:
        bronze = bronze.filter(col("processed_at") < timestamp_literal(until))
    store.gold.replace_dates(daily_summary(bronze))
    return store.gold.read()


def refresh_gold(store: Store, since: datetime) -> DataFrame:
    """Recompute dates with rows processed at or after `since`, and return gold with `rewritten` and `previous_total`."""
    bronze = store.lake.read()
    new_rows = bronze.filter(
        (col("processed_at") >= timestamp_literal(since)) & isnotnull("email_date")
    )
    stale_dates = new_rows.select("email_date", lit(True).alias("rewritten")).distinct()
    previous = store.gold.read().select(
        "email_date", col("total_emails").alias("previous_total")
    )
    changes = materialize(
        stale_dates.join(previous, "email_date", "full").fillna({"rewritten": False}),
        "gold-changes",
    )
    store.gold.replace_dates(
        daily_summary(_filter_by_dates(bronze, changes.filter("rewritten")))
    )
    return changes.join(store.gold.read(), "email_date")


def export_gold(store: Store, target: ReportingTable | None = None) -> DataFrame:
    """Overwrite the reporting table with the stored gold layer and return its contents."""
    target = target or store.reporting
    target.overwrite(store.gold.read())
    return target.read()


def run_gated_gold(store: Store, target: ReportingTable | None = None) -> DataFrame:
    """Build and export gold for dates that pass the quality gate, and return each date's status and exported metrics.

    Only dates whose latest status is PASS are exported to the reporting table, even if the gold layer holds others.
    """
    bronze = store.lake.read()
    target = target or store.reporting
    store.daily_reports.replace_dates(daily_quality_gate(bronze))
    gate_results = store.daily_reports.read().select(
        "email_date", "overall_score", "status"
    )
    passing_dates = gate_results.filter(col("status") == "PASS")
    store.gold.replace_dates(daily_summary(_filter_by_dates(bronze, passing_dates)))
    target.overwrite(store.gold.read().join(passing_dates, "email_date", "left_semi"))
    return gate_results.join(target.read(), "email_date", "left")
