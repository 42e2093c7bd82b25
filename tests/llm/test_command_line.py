from postroom.llm.__main__ import main
from postroom.llm.warc import parse_record, read_archives
from tests.llm.test_derivatives import (
    HTML_CONTENT_TYPE_HEADER,
    PAGE_HTML,
    PAGE_TEXT,
    make_warc_response,
)
from tests.support import collect_column, data_dir


def test_derive_archives_writes_text_archives_and_index(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(
        make_warc_response("page", PAGE_HTML.encode(), HTML_CONTENT_TYPE_HEADER)
    )
    main(
        [
            "derive_archives",
            "--input",
            str(tmp_path / "crawl.warc"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    (conversion,) = collect_column(
        read_archives(spark, str(tmp_path / "out/conversion")), "record"
    )
    assert parse_record(conversion)[1].decode() == PAGE_TEXT
    assert collect_column(
        spark.read.parquet(str(tmp_path / "out/index")), "warc_type"
    ) == ["conversion", "metadata"]


def test_writes_report_to_output_path(spark, tmp_path):
    main(
        [
            "best_inner_products",
            "--input",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert set(collect_column(spark.read.parquet(str(tmp_path / "out")), "rank")) == {
        1,
        2,
        3,
        4,
        5,
    }
