"""Small synthetic corpora for tests."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import data_dir, create_df

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row doc block shard size taken target before range epoch n_words n_removed score rejected band verdict keep host
    salt lines n_lines n_tokens set_id cell copies item words start query rank _piece _word _bits
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no break spaces",
    "nul\0inside nul\0\0inside",
    "x" * 70_000,
    "🙂 é",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    """Generate seeded random words. Duplicates are rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 12))) for _ in range(count)]


def make_documents(texts: list[str | None], **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, a map column, and a column whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], lit("mine"))
        | {"tags": expr("map('a', 1)")}
    )


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame and apply `with_conflicting_columns`."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS, rows).repartition(3))


def read_table_rows(
    scale_factor: str, table: str, sql: str | None = None
) -> list[dict]:
    """Read a Parquet table with DuckDB and return its rows, or the result of `sql` if given."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir(scale_factor)}/{table}.parquet'"
        )
        return connection.sql(sql or f"FROM {table}").to_arrow_table().to_pylist()
