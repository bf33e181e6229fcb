"""Allow or block pages using URL rules indexed by their rarest literal token.

A rule is ``host/path``, such as ``example.com/en/``. It matches that host and all its subdomains when the URL's path
starts with the rule's. ``*`` is a wildcard, and either part may be empty. Each rule is indexed by whichever of its
tokens appears in the fewest URLs. URLs are joined to candidate rules on that token, and only the candidates' regular
expressions are evaluated, so the cost per URL is nearly independent of the number of rules.

The longest matching rule takes precedence; ties prefer ``block`` over ``allow``, then the first rule in code point
order. Rules with a null in either column are ignored. A null URL, or one without ``://``, has an empty host and path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)

from riskloom.llm.columns import text_or_empty, unique_column_name
from riskloom.llm.joins import join_skewed
from riskloom.sources.scratch import Workspace, store

VERDICTS = ("allow", "block")

_ADDRESS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token with literal separators on both sides, so any matching URL must contain it as a complete token.
_DELIMITED_TOKEN_PATTERN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens; serves as the join key for rules without a delimited token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` (or null) and ``verdict`` for each input row.

    ``rules`` has the columns ``rule`` and ``verdict``, and may be arbitrarily large.
    """
    addresses = pages.select("page_id", _normalized_address().alias("address"))
    joined = join_skewed(
        addresses,
        _find_best_matching_rules(addresses, rules, default),
        "address",
        "page_id",
        "left",
    )
    host, path = _host_and_path(col("address"))
    verdict = coalesce("verdict", lit(default))
    return joined.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        "rule",
        verdict.alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages whose verdict is ``allow``."""
    address_col = unique_column_name(pages, "address")
    verdict_col = unique_column_name(pages, "verdict")
    best_matches = _find_best_matching_rules(
        pages.select(_normalized_address().alias("address")), rules, default
    )
    verdicts = best_matches.select("address", "verdict").toDF(address_col, verdict_col)
    joined = join_skewed(
        pages.withColumn(address_col, _normalized_address()),
        verdicts,
        address_col,
        "page_id",
        "left",
    )
    return joined.filter(coalesce(verdict_col, lit(default)) == "allow").drop(
        address_col, verdict_col
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``verdict``, ``regex`` and least frequent ``token`` in ``url_tokens``."""
    valid_verdict = when(col("verdict").isin(*VERDICTS), col("verdict"))
    verdict = valid_verdict.otherwise(
        raise_error(concat(lit("Unknown verdict: "), "verdict"))
    )
    valid_rules = (
        rules.select("rule", "verdict").dropna().withColumn("verdict", verdict)
    )
    host, path = _host_and_path(col("rule"))
    host = _lower_case(host)
    # Make the host's boundaries explicit with a leading dot and a trailing slash. Paths are prefixes, so stay open-ended.
    delimited_rule = concat(lit("."), host, when(path == "", "/").otherwise(path))
    tokens = explode_outer(
        regexp_extract_all(delimited_rule, lit(_DELIMITED_TOKEN_PATTERN), 0)
    )
    rule_tokens = valid_rules.withColumn("token", tokens).fillna(
        _MATCH_ALL_TOKEN, "token"
    )
    with_counts = join_skewed(
        rule_tokens, url_tokens.groupBy("token").count(), "token", "rule", "left"
    )
    sort_key = struct(coalesce("count", lit(0)), "token")
    indexed_rules = with_counts.groupBy("rule", "verdict").agg(
        min_by("token", sort_key).alias("token")
    )
    return indexed_rules.withColumn("regex", _build_rule_regex(host, path))


def _find_best_matching_rules(
    addresses: DataFrame, rules: DataFrame, default: str
) -> DataFrame:
    """Return the highest-precedence rule and its verdict for each distinct address that matches any rule."""
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}"
        )
    tokens = array_union(
        regexp_extract_all("address", lit(_TOKEN_PATTERN), 0),
        array(lit(_MATCH_ALL_TOKEN)),
    )
    with Workspace(rules.sparkSession, "url-filter") as workspace:
        url_tokens = workspace.store(addresses.select("address").distinct()).withColumn(
            "token", explode(tokens)
        )
        candidates = join_skewed(
            url_tokens,
            workspace.store(index_rules(rules, url_tokens)),
            "token",
            "address",
        )
        matches = candidates.filter(regexp_like("address", "regex"))
        precedence = struct(
            -length("rule"), col("verdict") == "allow", "rule", "verdict"
        )
        best_matches = matches.groupBy("address").agg(F.min(precedence).alias("winner"))
        return store(
            best_matches.select("address", "winner.rule", "winner.verdict"), "url-rules"
        )


def _normalized_address() -> Column:
    """Return the URL's lowercased host followed by its path, which is empty or begins with a slash."""
    url = text_or_empty("url")
    return concat(
        _lower_case(regexp_extract(url, _ADDRESS_PATTERN, 1)),
        regexp_extract(url, _ADDRESS_PATTERN, 2),
    )


def _host_and_path(address: Column) -> tuple[Column, Column]:
    return substring_index(address, "/", 1), regexp_extract(address, "(?s)/.*", 0)


def _lower_case(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _build_rule_regex(host: Column, path: Column) -> Column:
    def escape_literals(part: Column) -> Column:
        return regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")

    # Atomic groups commit each wildcard to its first match, which prevents catastrophic backtracking.
    def glob_to_regex(part: Column, char_class: str, suffix: str) -> Column:
        expanded = replace(escape_literals(part), lit("*"), lit(f")(?>{char_class}*?"))
        return concat(lit("(?>"), expanded, lit(f"{suffix})"))

    subdomains = when(host == "", "[^/]*").otherwise(r"(?:[^/]*\.)?")
    return concat(
        lit(r"(?s)\A"),
        subdomains,
        glob_to_regex(host, "[^/]", "(?![^/])"),
        glob_to_regex(path, ".", ""),
    )
