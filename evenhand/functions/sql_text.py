"""Format SQL identifiers and literals for expressions too large to build with the Column API."""


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"
