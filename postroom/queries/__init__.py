"""Entry points for all jobs and reports. Each takes a session and an input table folder or a store's current tables.

Jobs that write create a new store in the shared folder and return the data read back from it. Each module has a
matching `*_sql` module with equivalent DuckDB queries, where SQL can express them; the tests compare the two.
"""

from datetime import UTC, datetime

# Default reference time ("now") for reports: the time at which the input tables were exported.
AS_OF = datetime(2024, 1, 25, 12, tzinfo=UTC)
