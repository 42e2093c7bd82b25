from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from postroom.plans.retention import apply_retention, compact
from postroom.queries import AS_OF
from postroom.schemas import BRONZE_EMAILS, EMAIL_INDEX, INDEX_EXPORT
from postroom.sources import batches, kafka, lake, vector_files
from postroom.sources.batches import AppendTable, UpsertTable
from postroom.sources.folders import (
    CHECKPOINT_DIR_KEY,
    Folder,
    materialize,
    new_temp_folder,
    temporary_tables,
)
from postroom.sources.tables import Tables
from postroom.streaming.running import start, await_queries
from tests.samples import ANN, BOB, ago, make_index_row, stored
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)

KEY_VALUE_PAIRS = {"key": "string", "value": "int"}


def pairs(spark, **values):
    return create_df(
        spark,
        KEY_VALUE_PAIRS,
        [{"key": key, "value": value} for key, value in values.items()],
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(
        Folder(spark, tmp_path / "table"), KEY_VALUE_PAIRS, base=pairs(spark, base=0)
    )
    assert table.append(pairs(spark, first=1)) == 0
    table.append(pairs(spark, repeated=2), batch=0)
    failing_df = spark.range(4, numPartitions=4).select(
        lit("failed").alias("key"),
        when(col("id") < 3, 1).otherwise(raise_error("lost")).alias("value"),
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    assert table.append(pairs(spark, second=3)) == 1
    assert collect_column(table.read(), "key") == ["base", "first", "second"]


@pytest.mark.parametrize("batches_per_snapshot", [1, 2, 100])
def test_upserts_replace_by_key(spark, tmp_path, monkeypatch, batches_per_snapshot):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    table = UpsertTable(
        Folder(spark, tmp_path / "table"),
        KEY_VALUE_PAIRS,
        ["key"],
        base=pairs(spark, a=0, b=0),
    )
    table.upsert(pairs(spark, b=9, c=9), batch=9)
    table.upsert(pairs(spark, c=10))
    assert dict(table.read().collect()) == {"a": 0, "b": 9, "c": 10}


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Tables(spark, tmp_path).stream("mail_queue")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(pairs(spark, a=1), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_temp_folder(cluster_session, "test")


@pytest.mark.parametrize(
    "layout", [lake.BY_MAILBOX_AND_DAY, lake.BY_BUCKET_AND_DAY, lake.BY_BUCKET]
)
def test_lake_isolates_edge_case_mailbox_names_and_prunes_partitions(
    spark, tmp_path, layout
):
    mailboxes = [
        ANN,
        ANN,
        ANN.upper(),
        "",
        None,
        "a/b%2F=é",
        "a_b_2F__",
        "007",
        "x" * 400,
    ]
    emails_df = create_df(
        spark,
        BRONZE_EMAILS,
        [
            stored("a", sent_at, user_email=m)
            for m in mailboxes
            for sent_at in (AS_OF, None)
        ],
    )
    email_lake = lake.Lake(Folder(spark, tmp_path), layout)
    email_lake.append(emails_df)
    assert_same_rows(
        collect_sorted_rows(email_lake.read().drop("record_id")),
        collect_sorted_rows(emails_df),
    )
    for mailbox in {*mailboxes, "unknown"} - {None}:
        assert collect_column(email_lake.read(mailbox), "user_email") == [
            mailbox
        ] * 2 * mailboxes.count(mailbox)
    assert (
        layout[0]
        in get_query_plan(email_lake.read(ANN))
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )


def test_reading_corrupt_lake_file_raises(spark, tmp_path):
    email_lake = lake.Lake(Folder(spark, tmp_path))
    email_lake.append(
        create_df(spark, BRONZE_EMAILS, [stored("a", subject="Quarterly")])
    )
    (file,) = tmp_path.rglob("*.parquet")
    # Simulate file corruption.
    file.write_bytes(file.read_bytes().replace(b"Quarterly", b"Quartered", 1))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        email_lake.read().collect()


def collect_streamed_ids(email_lake: lake.Lake) -> list[str]:
    streamed_ids = []
    writer = email_lake.stream().writeStream.foreachBatch(
        lambda batch_df, _: streamed_ids.extend(collect_column(batch_df, "id"))
    )
    await_queries(
        start(writer, new_temp_folder(email_lake.emails.spark, "progress"), None)
    )
    return streamed_ids


def test_retention_applies_to_subsequent_batch_and_stream_reads(spark, tmp_path):
    rows = [
        stored("last kept", ago(days=30.5)),
        stored("future", ago(days=-4000)),
        stored("undated", None),
        stored("first expired", ago(days=30.5, microseconds=1)),
        stored("undated and old", None, processed_at=ago(days=40), user_email=BOB),
    ]

    def open_lake():
        return lake.Lake(Folder(spark, tmp_path), lake.BY_DAY)

    open_lake().append(create_df(spark, BRONZE_EMAILS, rows))
    assert set(apply_retention(open_lake(), AS_OF).collect()) == {
        (ANN, 3, 1, date(2023, 12, 26)),
        (BOB, 0, 1, None),
    }
    assert collect_column(open_lake().read(), "id") == [
        "future",
        "last kept",
        "undated",
    ]
    assert collect_column(apply_retention(open_lake(), AS_OF), "removed_rows") == [0]
    assert collect_column(
        apply_retention(open_lake(), AS_OF, days=90), "kept_rows"
    ) == [3]
    assert collect_streamed_ids(open_lake()) == ["future", "last kept", "undated"]
    assert len(list(tmp_path.glob("emails/day=*"))) == 5


def test_retention_deletes_expired_partitions_from_lake_created_in_same_run(
    spark, tmp_path
):
    email_lake = lake.Lake(Folder(spark, tmp_path), lake.BY_DAY)
    email_lake.append(
        create_df(
            spark, BRONZE_EMAILS, [stored("kept"), stored("expired", ago(days=31))]
        )
    )
    assert collect_column(apply_retention(email_lake, AS_OF), "removed_rows") == [1]
    assert collect_column(spark.read.parquet(email_lake.emails.path), "id") == ["kept"]


@pytest.mark.parametrize("same_run", [True, False])
def test_compaction_deduplicates_to_first_delivery_and_keeps_later_appends(
    spark, tmp_path, monkeypatch, same_run
):
    first_deliveries = [
        stored("a", ago(days=2), subject="first"),
        stored("a", user_email=BOB),
        stored("A"),
        stored(""),
    ]
    redeliveries = [
        stored("a", subject="redelivered"),
        stored("A"),
        stored(""),
        *[stored("a", user_email=None)] * 2,
    ]
    expected = collect_sorted_rows(
        create_df(spark, BRONZE_EMAILS, first_deliveries + redeliveries[2:])
    )
    email_lake = lake.Lake(Folder(spark, tmp_path), lake.BY_MAILBOX_AND_DAY, buckets=2)
    for rows in (redeliveries, first_deliveries):
        email_lake.append(create_df(spark, BRONZE_EMAILS, rows))
    email_lake = (
        email_lake
        if same_run
        else lake.Lake(Folder(spark, tmp_path), lake.BY_MAILBOX_AND_DAY, buckets=2)
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "rename", None)
        compact(email_lake)
    report = compact(email_lake)
    assert (report.rows_before, report.files_before, report.rows_after) == (
        9,
        5,
        7,
    ) and report.files_after <= 2
    assert (
        compact(email_lake).rows_after == 7 and email_lake.emails.exists() != same_run
    )
    assert_same_rows(collect_sorted_rows(email_lake.read().drop("record_id")), expected)
    email_lake.append(
        create_df(spark, BRONZE_EMAILS, [stored("later", user_email=BOB)])
    )
    assert collect_column(email_lake.read(BOB), "id") == ["a", "later"]
    assert collect_streamed_ids(email_lake) == collect_column(email_lake.read(), "id")


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1), "lasting")
    with temporary_tables():
        temp_files = materialize(spark.range(1), "passing").inputFiles()
    assert (
        outer_df.count() == 1
        and temp_files
        and not any(Folder(spark, file).exists() for file in temp_files)
    )


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        '""',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "back\\",
        '\\"',
        "#x",
        "null",
        "😀\t",
        "\0",
    ]
    vectors = [None, [], [0.1, -0.0, 3.4e38, 1e-45], [1.0]]
    timestamps = [None, ago(microseconds=1), ago(days=19_747)]
    rows = [
        make_index_row(
            f"#{n}",
            timestamps[n % 3],
            sender=text,
            sender_domain=text,
            body_embedding=vectors[n % 4],
        )
        for n, text in enumerate(texts)
    ]
    index_df = create_df(spark, EMAIL_INDEX, rows).coalesce(1)
    vector_files.write_vectors_csv(index_df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        vector_files.read_vectors_csv(spark, str(tmp_path / "csv"))
    ) == collect_sorted_rows(index_df.select(*INDEX_EXPORT))
    (file,) = Path(tmp_path / "csv").glob("part-*")
    assert file.read_text().startswith(",".join(INDEX_EXPORT) + "\n")


def test_read_index_parses_string_encoded_vectors(spark, tmp_path):
    (tmp_path / "index.json").write_text(
        '{"email_id": "a", "subject_embedding": "", "body_embedding": "[0.5,-1]"}'
    )
    (row,) = vector_files.read_index(spark, "json", path=str(tmp_path)).collect()
    assert (row.subject_embedding, row.body_embedding) == (None, [0.5, -1.0])


def test_converts_kafka_rows_to_queue_records(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    values = ['{"subject": "é"}'.encode(), b"\xff", None]
    kafka_rows = [
        {"partition": n, "offset": 7, "timestamp": AS_OF, "value": value}
        for n, value in enumerate(values)
    ]
    records_df = kafka.to_queue_records(create_df(spark, schema, kafka_rows))
    assert len(set(collect_column(records_df, "record_id"))) == 3
    assert collect_column(records_df, "record_json") == [None, None, values[0].decode()]
    assert kafka.topic_options("kafka://a:1,b:2/mail") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "topic": "mail",
    }
