"""Safely escaped SQL fragments. Wide projections use SQL strings, which are far cheaper to build than Columns."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as a SQL string literal. Dollar signs are also escaped so Spark does not expand ``${setting}``."""
    return (
        "'"
        + text.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\u0024"})
        + "'"
    )


def double_literal(number: float) -> str:
    """Format a finite number as a double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"{float(number)!r}D"


def text_array(texts: Iterable[str]) -> str:
    return f"cast(array({', '.join(map(text_literal, texts))}) AS array<string>)"


def double_array(numbers: Iterable[float]) -> str:
    return f"cast(array({', '.join(map(double_literal, numbers))}) AS array<double>)"


def column_array(names: Iterable[str], element_type: str = "double") -> str:
    """Build a SQL expression that combines the named columns into an array of ``element_type``."""
    elements = ", ".join(f"cast({quoted(name)} AS {element_type})" for name in names)
    return f"cast(array({elements}) AS array<{element_type}>)"
