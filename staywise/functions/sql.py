"""Safely quoted SQL fragments for expressions that are repeated over every feature or category.

Each ``Column`` operation makes dozens of Py4J calls, which on a wide table can take longer than a
small job itself. A SQL string sends the whole expression to the JVM at once.
"""

from collections.abc import Collection


def column(name: str, within: str | None = None) -> str:
    """Return the quoted identifier of a column, or of a field of the struct column ``within``."""
    parts = [name] if within is None else [within, name]
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def as_double(name: str, within: str | None = None) -> str:
    """Return SQL that casts a numeric or boolean :func:`column` to double."""
    return f"double({column(name, within)})"


def number(value: float | None) -> str:
    """Return a SQL double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return a SQL string literal, hex-encoded because escaping rules depend on the session config."""
    return f"string(X'{value.encode().hex()}')"


def in_list_sql(expression: str, values: Collection[str]) -> str:
    """Return a SQL ``IN`` predicate over string ``values``, or ``false`` if there are none."""
    return f"{expression} IN ({', '.join(map(text, values))})" if values else "false"
