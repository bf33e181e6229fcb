"""Read raw tables from an input directory in which each ``<table>.csv`` is a file or a directory of part files."""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from riskloom.functions.sql_text import quoted, text_array, text_literal
from riskloom.operators.actions import collect_summary, map_concurrently
from riskloom.operators.frames import union_all, with_column_evaluated_once
from riskloom.sources import files
from riskloom.sources.catalog import raw_table
from riskloom.sources.csv_records import whole_records
from riskloom.sources.outputs import CSV_DIALECT

# Raw values that are read as null when they match the entire field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
SPLIT_THRESHOLD_CONFIG_KEY = "spark.riskloom.csv.splitAboveBytes"
DEFAULT_SPLIT_BYTES = 64 * 2**20
MAX_LARGE_FILES = 2_000_000


def find_table_path(spark: SparkSession, input_dir: str, name: str) -> str | None:
    """Return a table's CSV path, matching the file name case-insensitively, or None if it is missing."""
    raw_table(name)
    entries = (
        entry
        for entry in files.list_child_names(spark, input_dir)
        if entry.lower() == f"{name}.csv"
    )
    return next((f"{input_dir}/{entry}" for entry in entries), None)


def read_raw_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table, lowercasing column names, casting to declared types and converting null markers to null.

    The header determines the columns. A column not declared in the catalog is inferred as double if all its values
    are numeric, and as string otherwise. A malformed record or number fails the job instead of becoming null.
    """
    path = find_table_path(spark, input_dir, name)
    if path is None:
        raise FileNotFoundError(f"The delivery in {input_dir} has no {name}.csv")
    source_df = spark.read.options(**CSV_DIALECT).csv(path)
    header = [column.lower() for column in source_df.columns]
    if not header:
        raise ValueError(f"{path} has no header")
    raw_df = _read_string_fields(spark, path, header, source_df.inputFiles())
    declared_types = raw_table(name).columns
    types = declared_types | _infer_column_types(
        raw_df, [column for column in header if column not in declared_types]
    )
    return raw_df.selectExpr(
        *(_cast_column_sql(column, types[column]) for column in header)
    )


def _read_string_fields(
    spark: SparkSession, path: str, header: list[str], uris: list[str]
) -> DataFrame:
    """Read all fields as strings, choosing a read strategy for each file.

    A small file is read by a single task. Its line separator must be set explicitly, or the parser would also normalize
    line endings inside quotes. A large file is split across tasks, and any multiline records are reassembled first.
    """
    large_files = _find_large_files(spark, path)
    schema = ", ".join(f"{quoted(column)} string" for column in header)

    def choose_strategy(uri: str) -> tuple[bool, str | None]:
        name = _file_name(uri)
        return name in large_files, (
            files.detect_line_separator(spark, unquote(uri))
            if large_files.get(name, True)
            else None
        )

    def read_files(is_large: bool, line_sep: str | None, names: list[str]) -> DataFrame:
        file_filter = (
            "true"
            if len(names) == len(uris)
            else f"_metadata.file_name IN ({', '.join(names)})"
        )
        if is_large and line_sep:
            records = whole_records(
                spark.read.text(path, lineSep=line_sep[-1]).filter(file_filter),
                line_sep[-1],
            )
            return _parse_records(records, schema, header)
        line_options = {"multiLine": True, "lineSep": line_sep} if line_sep else {}
        reader = spark.read.schema(schema).options(
            **CSV_DIALECT, **line_options, enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(path).filter(file_filter)

    files_by_strategy = defaultdict(list)
    for uri, strategy in zip(uris, map_concurrently(spark, choose_strategy, uris)):
        files_by_strategy[strategy].append(text_literal(_file_name(uri)))
    return union_all(
        read_files(*strategy, names) for strategy, names in files_by_strategy.items()
    )


def _parse_records(records: DataFrame, schema: str, header: list[str]) -> DataFrame:
    """Parse complete CSV records into columns. Like Spark's CSV reader, this fails on a header mismatch."""
    options = {name: str(value) for name, value in CSV_DIALECT.items()} | {
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    parsed_df = with_column_evaluated_once(
        records, "fields", from_csv("record", schema, options)
    )
    header_matches = (
        f"transform(array(fields.*), name -> lower(name)) <=> {text_array(header)}"
    )
    error_expr = (
        "raise_error(file || ' has another header than the other files of its table')"
    )
    is_data = f"CASE WHEN NOT is_header THEN true WHEN {header_matches} THEN false ELSE {error_expr} END AS is_data"
    return parsed_df.selectExpr("fields", is_data).filter("is_data").select("fields.*")


def _file_name(uri: str) -> str:
    return uri.rpartition("/")[2]


def _find_large_files(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each file large enough for a parallel scan to whether it may contain multiline records."""
    threshold = int(
        spark.conf.get(SPLIT_THRESHOLD_CONFIG_KEY, str(DEFAULT_SPLIT_BYTES))
    )
    if files.total_bytes(spark, path) <= threshold:
        return {}
    open_quote = """(length(value) - length(replace(value, '"'))) % 2 AS open_quote"""
    lines = (
        spark.read.text(path)
        .filter(f"_metadata.file_size > {threshold}")
        .selectExpr("_metadata.file_name", open_quote)
    )
    quote_flags = collect_summary(
        lines.groupBy("file_name").max("open_quote"), "large files", MAX_LARGE_FILES
    )
    return {name: bool(has_open_quote) for name, has_open_quote in quote_flags}


def _not_missing_sql(column: str) -> str:
    return f"{quoted(column)} NOT IN ({', '.join(map(text_literal, NULL_MARKERS))})"


def _infer_column_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    if not columns:
        return {}
    exprs = [
        f"count_if({_not_missing_sql(name)} AND try_cast({quoted(name)} AS double) IS NULL)"
        for name in columns
    ]
    non_numeric_counts = df.selectExpr(*exprs).first()
    return {
        name: "string" if count else "double"
        for name, count in zip(columns, non_numeric_counts)
    }


def _cast_column_sql(column: str, dtype: str) -> str:
    field = value_expr = quoted(column)
    if dtype != "string":
        error_prefix = text_literal(f"Column {column} is declared {dtype} but holds: ")
        # Raising inside a lambda keeps the projection out of whole-stage code generation, which would put all columns
        # into one method too large for the JVM to compile.
        error_expr = (
            f"transform(array({field}), text -> raise_error({error_prefix} || text))[0]"
        )
        # Integers are often exported as "12.0".
        value_expr = f"""coalesce(
            try_cast({field} AS {dtype}),
            try_cast(regexp_replace({field}, '[.]0*$', '') AS {dtype}),
            {error_expr})"""
    return f"if({_not_missing_sql(column)}, {value_expr}, NULL) AS {field}"
