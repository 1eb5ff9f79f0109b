"""Quoting helpers for SQL expression strings.

Operators that apply one expression to every column of a wide table use SQL strings, because building the same
expression tree from ``Column`` objects costs several JVM calls per node.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
