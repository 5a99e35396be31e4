"""Reference SQL for the log jobs, used to test them against another engine.

Each ``<name>.sql`` file holds one query over the log tables in DuckDB's
dialect; ``{fragment}`` placeholders pull in shared common table
expressions from the fragment files of the same folder.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
FRAGMENTS = ("typed_log", "cleaned_rows", "timed_events")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full reference query ``name``, fragments filled in.

    ``typed_log_taken`` is the typed log restricted to the first delivery
    (by arrival) of each row-file name.
    """
    parts = {f: _read(f).strip() for f in FRAGMENTS}
    parts["typed_log_taken"] = parts["typed_log"].replace(
        "FROM interaction_log) l)",
        "FROM interaction_log WHERE file_id IN (SELECT file_id FROM (SELECT file_id, row_number() OVER "
        "(PARTITION BY file_name ORDER BY received_at, file_id) AS k FROM landed_files "
        "WHERE layout = 'csv_rows') WHERE k = 1)) l)")
    return _read(name).format(**parts)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in FRAGMENTS)
