"""Index I/O for non-Parquet formats that store vectors as bracketed strings: CSV exports and relational tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postroom.functions.vectors import vector_from_text, vector_to_text
from postroom.schemas import INDEX_EXPORT, VECTOR, to_ddl

_VECTORS = [name for name, dtype in INDEX_EXPORT.items() if dtype == VECTOR]

# RFC 4180 quoting, with no trimming or rounding. Null is written as an empty field and '' as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_typed_vectors(df: DataFrame) -> DataFrame:
    """Parse any string-typed vector columns of an index DataFrame into arrays."""
    string_columns = [
        name for name, dtype in df.dtypes if name in _VECTORS and dtype == "string"
    ]
    return df.withColumns(
        {name: vector_from_text(col(name)) for name in string_columns}
    )


def read_index(spark: SparkSession, source_format: str, **options: str) -> DataFrame:
    """Load an index from any Spark data source, such as `jdbc`."""
    return with_typed_vectors(spark.read.load(format=source_format, **options))


def write_vectors_csv(index_df: DataFrame, path: str) -> None:
    """Write metadata and vectors to a new directory of CSV files, one per partition, each with a header."""
    export_df = index_df.select(*INDEX_EXPORT).withColumns(
        {name: vector_to_text(name) for name in _VECTORS}
    )
    export_df.write.options(**_CSV_OPTIONS).csv(path)


def read_vectors_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a `write_vectors_csv` export back losslessly."""
    csv_schema = INDEX_EXPORT | dict.fromkeys(_VECTORS, "string")
    # Unquoted empty fields always read as null. A unique nullValue keeps quoted empty strings from becoming null too.
    reader = spark.read.schema(to_ddl(csv_schema)).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return with_typed_vectors(reader.csv(path))
