"""Reference SQL kept beside the plans: for each job that plain SQL can state, a
DuckDB query over the same tables (registered as views under their names) that
computes the same rows. The test suite runs both and compares them."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


# Streams whose final result is, by definition, that of a batch job.
SAME_RESULT_AS = {
    "streaming_draw_totals": "draw_totals_city",
    "streaming_history_roll": "sales_history_roll",
}


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, one ``<job>.sql`` file per job."""
    sql = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
    for stream, batch in SAME_RESULT_AS.items():
        sql[stream] = sql[batch]
    return sql
