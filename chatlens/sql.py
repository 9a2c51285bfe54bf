"""Reference SQL kept beside the operators, used to check them in DuckDB.

Each ``.sql`` file states in plain SQL what one query returns, over views
named after the tables (``chat_users``, ``messages``, ...).  A file whose
first line is ``-- uses: <name>`` continues the common table expressions of
``<name>.sql``.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses: "


def reference_sql(name: str, package: str = "chatlens.operators") -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first, _, rest = text.partition("\n")
    if first.startswith(_USES):
        prefix = reference_sql(first[len(_USES):].strip(), package)
        return prefix.rstrip() + "\n" + rest
    return text


def available(package: str = "chatlens.operators") -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
