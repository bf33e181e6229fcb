"""Load the DuckDB SQL reference implementations of the queries.

They are stored in an ``sql`` directory next to each query's code, are not designed to scale, and serve as test oracles.
A ``${package/name}`` placeholder is expanded to the referenced statement as a subquery.
"""

import re
from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from an importable package, recursively inlining the statements it references."""
    sql = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)/(\w+)}",
        lambda match: f"({load_statement(f'riskloom.{match[1]}', match[2])})",
        sql,
    )
