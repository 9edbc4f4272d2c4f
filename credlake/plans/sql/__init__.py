"""Reference SQL (DuckDB dialect) stating what registry jobs return.

Each ``<name>.sql`` file holds one SELECT over the raw input tables or over other
named results; a first line ``-- needs: a, b`` lists the named results it reads.
``reference_sql(name)`` assembles the full statement with those results as CTEs.
``{WS}`` stands for the white-space characters that text cleanup collapses.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent

# Unicode white space plus the ASCII separators 0x1c-0x1f, as an RE2 class body.
WHITE_SPACE = r" \t\n\r\x{0b}\x{0c}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = (_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        needs = tuple(n.strip() for n in first[len("-- needs:"):].split(",") if n.strip())
    return needs, text.replace("{WS}", WHITE_SPACE)


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    code = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        return f"WITH {ctes}\nSELECT * FROM (\n{code}\n)"
    return f"WITH {ctes}\n{body}"


def job_names() -> list[str]:
    """Jobs with a reference statement (fragments start with an underscore)."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
