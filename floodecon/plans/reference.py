"""DuckDB statements that give what some of the queries return, over views named as the tables."""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent / "sql"
CONTINUES = "-- After shared/io_accounts.sql"


def reference_sql() -> dict[str, str]:
    """Statement by query name; those on IO tables begin with the same relations, kept once."""
    shared = (FOLDER / "shared" / "io_accounts.sql").read_text()
    texts = {path.stem: path.read_text() for path in sorted(FOLDER.glob("*.sql"))}
    return {name: shared + text if text.startswith(CONTINUES) else text for name, text in texts.items()}
