"""DuckDB SQL fragments shared by the `*_sql` modules. The connection's time zone must be UTC."""

from postroom.queries import AS_OF

NOW = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
TODAY = f"DATE '{AS_OF.date().isoformat()}'"
NEWEST_FIRST = "sent_at DESC NULLS LAST, email_id"
SPACES = r"[ \t\n\v\f\r]+"


def stripped(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACES}|{SPACES}$', '', 'g')"


def bare_address(header: str) -> str:
    bracketed_address = f"regexp_extract({header}, '^[^<>]*<([^>]*)>', 1)"
    return stripped(
        f"if(regexp_matches({header}, '^[^<>]*<[^>]*>'), {bracketed_address}, coalesce({header}, ''))"
    )


def has_label(labels: str, label: str) -> str:
    return f"coalesce(list_contains({labels}, '{label}'), false)"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_string(document: str, field: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{field}') = 'VARCHAR' THEN {document} ->> '$.{field}' END"


def parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def in_period(period: str) -> str:
    return f"""CASE {period}
        WHEN 'today' THEN sent_at::DATE = {TODAY}
        WHEN 'yesterday' THEN sent_at::DATE = {TODAY} - 1
        WHEN 'last_week' THEN sent_at BETWEEN {NOW} - INTERVAL 7 DAY AND {NOW} END"""


def rank(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"
