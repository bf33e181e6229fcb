"""Incremental per-key statistics, including exact medians, updated without rescanning earlier input rows.

For each measure, a key's *state* holds its moments, a sorted buffer of values around the median (``middle``) and the
count of values ``below`` that buffer (Munro and Paterson, 1980). Each batch merges its moments into the state, and its
values into the buffer or the counts on either side. The state is bounded, so merge cost does not grow with history.

A median can drift out of the buffer. Keys whose values do not all fit in it therefore also keep sorted, append-only
*value counts*, with totals per narrow magnitude bucket (``band``). When a median leaves the buffer, the totals identify
the buckets that now contain it, and only their values are read to rebuild the buffer. Skewed keys, with too many rows
in one batch for a single task to sort, use the same fallback.

States are much wider than input rows, so each batch shuffles them once, together with its rows, and writes them once.
It adds two versions to the state table: all merged states, followed by the few whose buffer had to be rebuilt.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from riskloom.operators.frames import union_all
from riskloom.operators.group_statistics import (
    AggregationSpec,
    typed_array_sql,
    find_skewed_keys,
    pack_groups,
)
from riskloom.operators.lookup import Lookup
from riskloom.operators.quantiles import VALUE_BUCKET_SQL
from riskloom.operators.running import running_totals
from riskloom.streaming.sinks import BATCH, AppendedTable, UpsertedTable

DEFAULT_MEDIAN_BUFFER_RADIUS = 32
# State rows are wide and every batch reads them, so retain only a few stale versions.
VERSIONS_PER_BATCH = 2
STATE_FAN_IN = 4 * VERSIONS_PER_BATCH

_STATE_SCHEMA = """struct<batch: bigint, size: bigint, counts: array<bigint>, flags: array<bigint>,
    amounts: array<struct<n: bigint, mean: double, squares: double, low: double, high: double, below: bigint,
        middle: array<double>>>,
    is_long: boolean>"""
_MOMENTS = """count({0}) AS n, coalesce(mean({0}), 0D) AS mean, coalesce(var_pop({0}) * count({0}), 0D) AS squares,
    min({0}) AS low, max({0}) AS high"""
_PASSTHROUGH_MOMENTS = "own.n AS n, own.mean AS mean, own.squares AS squares, own.low AS low, own.high AS high"
_IS_BELOW_BUFFER = "was.below > 0 AND value < was.middle[0]"
_IS_ABOVE_BUFFER = (
    "was.below + array_size(was.middle) < was.n AND value > element_at(was.middle, -1)"
)
# Moments are merged with the parallel algorithm of Chan, Golub and LeVeque (1979).
_MERGE = f"""(was, own) -> struct(
    was.n + own.n AS n,
    was.mean + (own.mean - was.mean) * (own.n / greatest(was.n + own.n, 1)) AS mean,
    was.squares + own.squares + pow(own.mean - was.mean, 2) * was.n * (own.n / greatest(was.n + own.n, 1)) AS squares,
    least(was.low, own.low) AS low,
    greatest(was.high, own.high) AS high,
    was.below + array_size(filter(own.middle, value -> {_IS_BELOW_BUFFER})) AS below,
    sort_array(concat(was.middle, filter(own.middle, value -> NOT ({_IS_BELOW_BUFFER} OR {_IS_ABOVE_BUFFER})))) AS middle)"""
_BUFFER_CONTAINS_MEDIAN = "own.below <= (own.n - 1) DIV 2 AND own.n DIV 2 < own.below + array_size(own.middle)"
_NEEDS_MEDIAN_RECOMPUTE = (
    f"own.n > 0 AND NOT coalesce({_BUFFER_CONTAINS_MEDIAN}, false)"
)
_STATISTICS = """own -> if(own.n = 0, array_repeat(double(NULL), 5), array(
    if(own.low = own.high, own.low, own.mean),
    (own.middle[int((own.n - 1) DIV 2 - own.below)] + own.middle[int(own.n DIV 2 - own.below)]) / 2,
    own.low,
    own.high,
    if(own.n > 1, if(own.low = own.high, 0D, sqrt(own.squares / (own.n - 1))), NULL)))"""
# Infinities and NaN go in sentinel buckets outside the range of the finite values' buckets.
_BAND_WITH_NON_FINITE = f"CASE WHEN abs(value) < double('infinity') THEN {VALUE_BUCKET_SQL} WHEN value < 0 THEN -1000000L ELSE 1000000L END"


@dataclass(frozen=True)
class IncrementalStatistics:
    """Incremental equivalent of ``group_statistics`` over all rows added so far. Null keys form one group.

    ``reach`` is the number of values buffered on either side of each median. It affects only state size and speed.
    """

    spark: SparkSession
    folder: str
    key: str
    summary: AggregationSpec
    reach: int = DEFAULT_MEDIAN_BUFFER_RADIUS

    def __post_init__(self) -> None:
        if self.summary.distinct_counts or self.reach < 1:
            raise ValueError(
                "Distinct counts do not merge, and the reach must be at least 1"
            )

    @property
    def states(self) -> UpsertedTable:
        return UpsertedTable(
            self.spark,
            f"{self.folder}/state_versions",
            [self.key],
            STATE_FAN_IN,
            sort=True,
        )

    @property
    def value_counts(self) -> AppendedTable:
        """Counts (``rows``) by key, ``column_index``, ``band`` and ``value``. A null value marks a bucket total."""
        return AppendedTable(
            self.spark, f"{self.folder}/value_counts", arrange=self._added_up_in_order
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge the next batch (IDs start at 0) and return the statistics for its keys. Replays are idempotent."""
        versions = self.states.versions
        version = batch_id * VERSIONS_PER_BATCH
        num_versions = versions.batch_count()
        if version > num_versions:
            num_batches = num_versions // VERSIONS_PER_BATCH
            raise ValueError(
                f"Batch {batch_id} cannot follow the {num_batches} batches that {self.folder} holds"
            )
        if num_versions <= version + 1:
            skewed_keys = find_skewed_keys(df, self.key)
            if num_versions == version:
                self.states.upsert_as_laid_out(
                    self._merged(self._summarised(df, skewed_keys, version > 0)),
                    version,
                )
            merged_df = versions.batch(version).drop(BATCH)
            self._count_values(merged_df, df, skewed_keys, batch_id)
            self.states.upsert(self._repaired(merged_df), version + 1)
        versions.compact(version + 1)
        return self._statistics(
            versions.batch(version)
            .filter("NOT has_drifted")
            .union(versions.batch(version + 1))
        )

    def read(self) -> DataFrame:
        """Return the statistics as of the last batch that committed both of its versions."""
        num_committed = (
            self.states.versions.batch_count()
            // VERSIONS_PER_BATCH
            * VERSIONS_PER_BATCH
        )
        return self._statistics(
            self.states.read(
                lambda versions_df: versions_df.filter(col(BATCH) < num_committed)
            )
        )

    def states_of(self, df: DataFrame) -> DataFrame:
        """Return the stored states for the keys in ``df``, skipping data pages far from those keys."""
        return self.states.read(self._keys_of(df).pick)

    def _keys_of(self, df: DataFrame) -> Lookup:
        return Lookup.of_few(df.select(self.key).distinct(), [self.key])

    def _count_values(
        self, merged_df: DataFrame, df: DataFrame, skewed_keys: Lookup, batch_id: int
    ) -> None:
        uncounted_df = merged_df.filter("is_long").selectExpr(
            self.key, "posexplode(uncounted) AS (column_index, own)"
        )
        value_dfs = [
            uncounted_df.selectExpr(self.key, "column_index", "explode(own) AS value")
        ]
        if skewed_keys.row_count:
            explode_sql = f"posexplode({typed_array_sql('double', '{}', self.summary.amounts.values())}) AS (column_index, value)"
            value_dfs.append(
                skewed_keys.join(df, "left_semi").selectExpr(self.key, explode_sql)
            )
        bucketed_df = (
            union_all(value_dfs)
            .filter("value IS NOT NULL")
            .selectExpr("*", f"{_BAND_WITH_NON_FINITE} AS band", "1L AS rows")
        )
        self.value_counts.append(
            bucketed_df.withColumn("value", expr("explode(array(value, NULL))")),
            batch_id,
        )

    def _repaired(self, merged_df: DataFrame) -> DataFrame:
        """Rebuild and return only the states where a median has drifted out of its buffer."""
        drifted_df = merged_df.filter("has_drifted")
        measures_df = drifted_df.selectExpr(
            self.key, "posexplode(amounts) AS (column_index, own)"
        ).filter(_NEEDS_MEDIAN_RECOMPUTE)
        drifted_measures = Lookup.of_few(
            measures_df.select(self.key, "column_index", "own.n"),
            [self.key, "column_index"],
        )
        return (
            self._rebuilt(drifted_df, drifted_measures)
            if drifted_measures.row_count
            else merged_df.limit(0)
        )

    def _summarised(
        self, df: DataFrame, skewed_keys: Lookup, has_states: bool
    ) -> DataFrame:
        """Aggregate a batch into states range-partitioned by key, with the previous state (or null) in ``old``.

        The buffer holds all of the batch's values. It is null for ``skewed_keys``, whose values are not collected.
        """
        key = self.key
        skew_flags = replace(
            skewed_keys, table=skewed_keys.table.withColumn("_is_crowded", lit(True))
        )
        flagged_df = (
            skew_flags.join(df)
            if skewed_keys.row_count
            else df.withColumn("_is_crowded", lit(None).cast("boolean"))
        )
        combined_df = flagged_df.withColumn("_old", lit(None).cast(_STATE_SCHEMA))
        if has_states:
            # Drop other keys' states after the shuffle if filtering them out first would need an extra shuffle.
            keys = self._keys_of(df)
            versions_df = self.states.versions.stored()
            candidates_df = (
                keys.pick(versions_df)
                if keys.fits_broadcast
                else keys.narrow(versions_df)
            )
            old_state_sql = (
                f"struct({BATCH}, size, counts, flags, amounts, is_long) AS _old"
            )
            combined_df = union_all(
                [combined_df, candidates_df.selectExpr(key, old_state_sql)]
            )

        # Aggregations with collect_list run without codegen, so precompute their inputs.
        input_exprs, state_exprs = {}, []
        for index, amount_sql in enumerate(self.summary.amounts.values()):
            value_col = f"_value_{index}"
            collect_col = f"_gathered_{index}"
            input_exprs[value_col] = f"if(_old IS NULL, {amount_sql}, NULL)"
            input_exprs[collect_col] = (
                f"if(_old IS NULL AND _is_crowded IS NULL, {amount_sql}, NULL)"
            )
            buffer_sql = f"if(count({collect_col}) < count({value_col}), NULL, sort_array(collect_list({collect_col})))"
            state_exprs.append(
                f"struct({_MOMENTS.format(value_col)}, 0L AS below, {buffer_sql} AS middle)"
            )
        flag_exprs = [self.summary.measures[name] for name in self.summary.flags]
        count_template = "count_if(_old IS NULL AND ({}))"
        agg_exprs = [
            "count_if(_old IS NULL) AS size",
            f"{typed_array_sql('bigint', count_template, self.summary.counts.values())} AS counts",
            f"{typed_array_sql('bigint', count_template, flag_exprs)} AS flags",
            f"array({', '.join(state_exprs)}) AS amounts",
            "array_max(collect_list(_old)) AS old",
        ]
        partitioned_df = combined_df.repartitionByRange(key).withColumns(
            {name: expr(sql) for name, sql in input_exprs.items()}
        )
        return partitioned_df.groupBy(key).agg(*map(expr, agg_exprs)).filter("size > 0")

    def _merged(self, batch_states_df: DataFrame) -> DataFrame:
        """Merge batch states with previous states, sorted by key. ``has_drifted`` flags a median outside its buffer.

        For keys that overflow the buffer (``is_long``), ``uncounted`` holds each measure's values yet to be counted.
        """
        overflow_sql = f"""coalesce(old.is_long, false) OR size + coalesce(old.size, 0) > {2 * self.reach}
            OR exists(amounts, own -> own.middle IS NULL)"""
        flagged_df = batch_states_df.withColumn("is_long", expr(overflow_sql))

        def build_merge_sql(
            name: str, merge_lambda: str = "(was, own) -> was + own"
        ) -> str:
            return (
                f"if(old IS NULL, {name}, zip_with(old.{name}, {name}, {merge_lambda}))"
            )

        start_sql = f"greatest(own.below, own.n DIV 2 - {self.reach})"
        length_sql = f"greatest(own.n DIV 2 + {self.reach} - {start_sql}, 0)"
        buffer_sql = (
            f"slice(own.middle, int({start_sql} - own.below) + 1, int({length_sql}))"
        )
        trim_lambda = f"own -> struct({_PASSTHROUGH_MOMENTS}, {start_sql} AS below, {buffer_sql} AS middle)"
        uncounted_sql = "concat(if(NOT old.is_long, old.amounts[index].middle, array()), coalesce(own.middle, array()))"
        merged_df = flagged_df.selectExpr(
            self.key,
            "size + coalesce(old.size, 0) AS size",
            *(f"{build_merge_sql(name)} AS {name}" for name in ("counts", "flags")),
            f"transform({build_merge_sql('amounts', _MERGE)}, {trim_lambda}) AS amounts",
            "is_long",
            f"if(is_long, transform(amounts, (own, index) -> {uncounted_sql}), NULL) AS uncounted",
        )
        has_drifted = expr(
            f"is_long AND exists(amounts, own -> {_NEEDS_MEDIAN_RECOMPUTE})"
        )
        return merged_df.withColumn("has_drifted", has_drifted).sortWithinPartitions(
            self.key
        )

    def _rebuilt(self, states_df: DataFrame, drifted_measures: Lookup) -> DataFrame:
        """Return the states with the buffer of each measure in ``drifted_measures`` rebuilt from the value counts."""
        counts_df = self.value_counts.read()
        measure_keys = [self.key, "column_index"]
        start_sql = f"n DIV 2 - {self.reach}"
        end_sql = f"n DIV 2 + {self.reach}"
        totals_df = drifted_measures.join(
            drifted_measures.narrow(counts_df.filter("value IS NULL")), "inner"
        )
        buckets_df = totals_df.groupBy(*measure_keys, "n", "band").agg(
            F.sum("rows").alias("rows")
        )
        offset_sql = f"sum(rows) OVER (PARTITION BY {', '.join(measure_keys)} ORDER BY band) - rows AS before"
        target_buckets = buckets_df.selectExpr("*", offset_sql).filter(
            f"before < {end_sql} AND before + rows > {start_sql}"
        )
        target_buckets = Lookup.of_few(
            target_buckets.drop("rows"), [*measure_keys, "band"]
        )

        candidates_df = target_buckets.join(
            target_buckets.narrow(counts_df.filter("value IS NOT NULL")), "inner"
        )
        values_df = candidates_df.groupBy(*target_buckets.table.columns, "value").agg(
            F.sum("rows").alias("rows")
        )
        rank_ranges_df = running_totals(
            values_df, target_buckets.keys, ["value"], ["rows"]
        ).selectExpr(
            *(*measure_keys, "value"),
            f"greatest(before + rows_running - rows, {start_sql}) AS first",
            f"least(before + rows_running, {end_sql}) AS beyond",
        )
        buffers_df = (
            rank_ranges_df.filter("first < beyond")
            .groupBy(*measure_keys)
            .agg(
                F.min("first").alias("below"),
                expr(
                    "sort_array(flatten(collect_list(array_repeat(value, int(beyond - first))))) AS middle"
                ),
            )
        )
        buffer_map = expr(
            "map_from_entries(collect_list(struct(column_index, struct(below, middle)))) AS rebuilt"
        )
        rebuilt_df = buffers_df.groupBy(col(self.key).alias("owner")).agg(buffer_map)
        fields_sql = ", ".join(
            f"coalesce(rebuilt[index].{name}, own.{name}) AS {name}"
            for name in ("below", "middle")
        )
        amounts = expr(
            f"transform(amounts, (own, index) -> struct({_PASSTHROUGH_MOMENTS}, {fields_sql}))"
        )
        joined_df = states_df.join(rebuilt_df, expr(f"{self.key} <=> owner"), "left")
        return joined_df.withColumn("amounts", amounts).drop("owner", "rebuilt")

    def _added_up_in_order(self, counts_df: DataFrame) -> DataFrame:
        """Sum and sort the counts, with bucket totals after all values so that a scan of either can skip the other."""
        group_cols = [self.key, "column_index", "band", "value"]
        totals_df = counts_df.groupBy(*group_cols).agg(F.sum("rows").alias("rows"))
        sort_cols = [isnull("value"), *group_cols]
        return totals_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    def _statistics(self, states_df: DataFrame) -> DataFrame:
        amounts_sql = f"transform(amounts, {_STATISTICS}) AS amounts"
        distinct_counts_sql = "array_repeat(0L, 0) AS variety"
        groups_df = states_df.selectExpr(
            self.key, "size", "counts", "flags", amounts_sql, distinct_counts_sql
        )
        return pack_groups(groups_df, [self.key]).selectExpr(
            self.key, *self.summary.selection()
        )
