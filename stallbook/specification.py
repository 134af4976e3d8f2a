"""SQL specifications of the jobs' expected results.

Each job's specification is in the ``sql`` directory of its package. It is a DuckDB query over the
source tables, written for clarity rather than speed, and the tests check the Spark job against it.
``${name}`` in a specification expands to the specification with that name.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("stallbook.plans", "stallbook.streaming")


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((candidate for candidate in candidates if candidate.is_file()), None)


def has_specification(name: str) -> bool:
    """Return whether ``name`` has a SQL specification. Estimates and models have none."""
    return _find_sql_file(name) is not None


def load_specification(name: str) -> str:
    """Load the SQL specification ``name`` with all references expanded."""
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise KeyError(f"no SQL statement is called {name!r}")
    return expand_references(sql_file.read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` reference in ``sql`` with the corresponding specification."""
    template = Template(sql)
    return template.substitute(
        {name: load_specification(name) for name in template.get_identifiers()}
    )
