"""Reference DuckDB SQL statements that the tests compare each query's output against.

Statements live in the `sql` folder next to their query and are written for clarity, not for scale. They expect the
input tables to be registered as views and the time zone to be UTC. `$name` expands to the text of another statement.
"""

import re
from functools import cache
from pathlib import Path

# Columns omitted from a query's reference SQL because they have more than one valid value.
NONDETERMINISTIC_COLUMNS = {
    "warehouse_first_load_job": {"fact_id", "ville_id", "temps_id"},
    "fact_upsert": {"fact_id"},
    "dim_city_upsert": {"ville_id"},
    "dim_time_insert_new": {"temps_id"},
    "json_roundtrip": {"json_text"},
}


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    sql = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: load_statement(match[1]), sql)
