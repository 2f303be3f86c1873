"""URL host and path parsing, and matching against allow and block rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    length,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
)

from kerbline.functions.columns import ColumnOrName
from kerbline.llm.text import null_to_empty
from kerbline.operators.skew import join_skewed

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_host_and_path(url: ColumnOrName) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` (no query or fragment). Both are empty without ``://``."""
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {
        "host": translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
    }


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, path, rule, rule_verdict)`` for each distinct ``(host, path)`` that matches a rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL path; a null rule path matches any
    path. The longest rule takes precedence, with ties broken by the longer host and then in favour of blocking. Rules
    without a host or verdict are ignored. Matching joins on the host's parent domains, so it scales to millions of rules.
    """
    rules = rules.dropna(subset=["host", "verdict"]).select(
        col("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        col("verdict").alias("rule_verdict"),
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    url_domains = urls.select("host", "path", explode(domains).alias("domain"))
    matches = join_skewed(
        url_domains, rules, ["domain"], where=startswith("path", "prefix")
    )
    rule = concat("domain", "prefix").alias("rule")
    best_match = F.max(
        struct(length(rule), length("domain"), "rule_verdict", rule)
    ).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.rule_verdict")
    )
