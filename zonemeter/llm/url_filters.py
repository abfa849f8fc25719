"""Allow or block URLs by pattern rules, without evaluating every rule against every URL.

A rule is a host, optionally followed by a path prefix: ``example.com``, ``net/``, ``*/ads/*.gif$``.
The host also matches its subdomains and is ASCII case-insensitive. The rest is matched against the URL's path
and query. ``*`` matches any characters, within the host or after it, and a trailing ``$`` anchors the end.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching URL must
contain, choosing the one found in the fewest URLs. An equi-join on token finds each URL's candidate rules, and
only their regular expressions are evaluated. Rules without such a token use a match-all token shared by all URLs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_PATTERN = r"(?s)\A([^/]*?)(/.*?)?(\$?)\z"
_URL_TOKEN = r"[a-z0-9]+"
_WHOLE_RULE_TOKEN = r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"
_MATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def parse_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the lowercased host, the path and the query string, including its leading question mark."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _tokens(text: Column, pattern: str) -> Column:
    return array_distinct(
        array_append(
            regexp_extract_all(_ascii_lower(text), lit(pattern), 0), _MATCH_ALL_TOKEN
        )
    )


def _wildcard_to_regex(pattern: Column, char_class: str) -> Column:
    """Convert a wildcard pattern to a regex. All wildcards but the last use atomic groups to avoid backtracking."""
    escaped = regexp_replace(pattern, r"[\\.^$|?+()\[\]{}]", r"\\$0")
    atomic_pattern = regexp_replace(escaped, r"\*+([^*]+)(?=\*)", "(?>*$1)")
    return regexp_replace(atomic_pattern, r"\*+", f"{char_class}*?")


def _compile_rules(rules: DataFrame) -> DataFrame:
    host, path, anchor = (
        regexp_extract("rule", _RULE_PATTERN, group) for group in (1, 2, 3)
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/?]*\.)?"),
        _wildcard_to_regex(
            when(host == "", "*").otherwise(_ascii_lower(host)), "[^/?]"
        ),
        lit(r"(?=[/?]|\z)"),
        _wildcard_to_regex(path, "."),
        when(anchor == "", "").otherwise(r"\z"),
    )
    normalized_rule = concat(
        host, lit("/"), path, when(anchor == "", "*").otherwise("")
    )
    valid_rules = rules.select("rule", "verdict").filter(
        (col("rule") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    token = explode(_tokens(normalized_rule, _WHOLE_RULE_TOKEN))
    return valid_rules.select("*", regex.alias("expression"), token.alias("token"))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` and ``verdict`` with its ``expression`` and rarest ``token`` in ``url_tokens``."""
    frequencies = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    rarity_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    return (
        lookup(_compile_rules(rules), frequencies, ["token"], "left")
        .groupBy("rule", "verdict", "expression")
        .agg(min_by("token", rarity_key).alias("token"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each row's ``url``.

    ``rules`` has the columns ``rule`` and ``verdict``. The longest matching rule takes precedence; ties go
    to block rules, then to the first alphabetically. If no rule matches, the rule is null and the verdict
    is ``default``. Rules that are null or empty, or have an invalid verdict, are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty for a URL that is null or has no ``://``. Each input row, including duplicates,
    is returned once. Existing columns with the four output names are replaced and all others are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path, query = parse_url(col("row.url"))
    rows = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("row")
    )
    rows = rows.select(
        "row",
        host.alias("host"),
        path.alias("path"),
        concat(host, path, query).alias("address"),
    )
    tokens = (
        rows.select("address")
        .distinct()
        .withColumn("token", explode(_tokens(col("address"), _URL_TOKEN)))
    )
    rule_index = broadcast_if_small(materialize(index_rules(rules, tokens)))
    precedence = struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")
    best_matches = (
        lookup(tokens, rule_index, ["token"])
        .filter(regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.min(precedence).alias("first"))
    )
    return lookup(rows, best_matches, ["address"], "left").select(
        "row.*",
        "host",
        "path",
        "first.rule",
        coalesce("first.verdict", lit(default)).alias("verdict"),
    )
