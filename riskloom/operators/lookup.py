"""Skew-aware joins against a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull

from riskloom.functions.sql_text import text_literal
from riskloom.sources.scratch import materialize

BROADCAST_SETTING = "spark.riskloom.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
FEW_ROWS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, whose measured size determines the join strategy."""

    table: DataFrame
    keys: tuple[str, ...]
    row_count: int
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        materialized_df = materialize(table)
        row_count, size_bytes = materialized_df.selectExpr(
            "count(*)", "sum(octet_length(to_json(struct(*))))"
        ).first()
        return cls(
            materialized_df,
            tuple(keys),
            row_count,
            (size_bytes or 0) <= _broadcast_limit(table),
        )

    @classmethod
    def of_few(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Collect a typically small table in a single job, falling back to :meth:`of` if it is too large."""
        head = table.limit(FEW_ROWS + 1).toArrow()
        if len(head) > FEW_ROWS or head.nbytes > _broadcast_limit(table):
            return cls.of(table, keys)
        return cls(
            table.sparkSession.createDataFrame(head, table.schema),
            tuple(keys),
            len(head),
            True,
        )

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the table (left, inner, left_semi or left_anti) using null-safe key equality.

        A table too large to broadcast uses a salted join, which spreads a hot key across all tasks. Each lookup
        row is replicated only for the salts that occur with its key. Both joins are forced to sort-merge: the optimizer
        estimates sizes from compressed files and would otherwise broadcast a table already measured as too large.
        """
        key_aliases = {key: f"_lookup_{key}" for key in self.keys}
        lookup_df = self.table.withColumnsRenamed(key_aliases)
        join_condition = " AND ".join(
            f"{key} <=> {key_aliases[key]}" for key in self.keys
        )
        if self.fits_broadcast:
            return rows.join(broadcast(lookup_df), expr(join_condition), how).drop(
                *key_aliases.values()
            )

        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Salting by row position also spreads duplicate rows. Materialize to keep the salts stable across retries.
        salted_df = materialize(
            rows.selectExpr(
                "*", f"pmod(hash(monotonically_increasing_id()), {num_salts}) AS _salt"
            )
        )
        key_salts_df = salted_df.selectExpr(
            *self.keys, "_salt AS _lookup_salt"
        ).distinct()
        replicated_df = key_salts_df.join(
            lookup_df.hint("merge"), expr(join_condition)
        ).drop(*self.keys)
        joined_df = salted_df.join(
            replicated_df.hint("merge"),
            expr(f"{join_condition} AND _salt = _lookup_salt"),
            how,
        )
        return joined_df.drop(*key_aliases.values(), "_salt", "_lookup_salt")

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table, like a semi join, prefiltering with :meth:`narrow`."""
        is_exact = len(self.keys) == 1 and self.row_count <= FEW_ROWS
        return (
            self.narrow(rows) if is_exact else self.join(self.narrow(rows), "left_semi")
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in the table. Key columns must be integers or strings.

        Each key column's values, or their range for a large table, are pushed down to the scan. If the data is
        sorted by key, Parquet can then skip non-matching files and pages.
        """
        for key in self.keys:
            if self.row_count > FEW_ROWS:
                rows = rows.filter(
                    col(key).between(*self.table.agg(F.min(key), F.max(key)).first())
                    | isnull(key)
                )
                continue
            values = {row[0] for row in self.table.select(key).collect()}
            predicates = [f"{key} IS NULL" if None in values else "false"]
            if literals := [
                text_literal(value) if isinstance(value, str) else str(value)
                for value in values - {None}
            ]:
                predicates.append(f"{key} IN ({', '.join(literals)})")
            rows = rows.filter(" OR ".join(predicates))
        return rows


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
