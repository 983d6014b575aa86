"""Apply URL allow and block rules without a join and without running Python on the executors.

Each URL expands to a few candidate rule keys, each a host suffix followed by a path prefix. A Bloom filter cascade
built against all candidate keys in the table identifies exactly which are rules, and a second identifies allow rules.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from lakelens.llm.bloom_cascade import build_cascade
from lakelens.llm.corpus import or_empty
from lakelens.sources.storage import materialize

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A cascade with this many rules stays within its size limit when built against 10 ** 13 non-member keys.
RULES_PER_PASS = 8_000_000


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(or_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(or_empty(url), HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the `host` and `path` parsed from each page's `url`, the best matching `rule` and its `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. Its key is the host plus the path. The longest key takes precedence, with ties broken by the longer
    host. A key that is both allowed and blocked is blocked. A null path is treated as empty and matches every path.
    Rules with a missing host or an unknown verdict are ignored.

    If no rule matches, as for a null or empty URL, `rule` is null and the verdict is `default`. All rows are preserved,
    including duplicates, and empty input returns no rows. Existing columns with the four output names are overwritten.

    `pages` is scanned several times and must be deterministic, because a cascade is exact only for the keys it was
    built against. Rule sets larger than `rules_per_pass` are applied in several passes, with the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}, not {default!r}")
    rules = materialize(_prepare_rules(rules))
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest path.
    n_rules, max_labels, path_lengths = rules.agg(
        count("*"), F.max("n_labels"), collect_set("path_length")
    ).first()
    keys = _candidate_rule_keys(
        col("host"), col("path"), max_labels or 1, sorted(path_lengths) or [0]
    )

    annotated = pages.withColumns(
        {"host": url_host("url"), "path": url_path("url"), "rule": lit(None)}
    )
    universe = annotated.select(explode(keys).alias("key"))
    n_passes = math.ceil(n_rules / rules_per_pass) or 1
    for pass_index in range(n_passes):
        best_match = _best_rule(
            keys, rules.filter(pmod(F.hash("key"), n_passes) == pass_index), universe
        )
        annotated = (materialize(annotated) if pass_index else annotated).withColumn(
            "rule", greatest(best_match, "rule")
        )
    return annotated.withColumns(
        {"rule": col("rule.key"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def _best_rule(keys: Column, rules: DataFrame, universe: DataFrame) -> Column:
    """Return the best rule among `keys` as a struct that compares greater for higher precedence, or null if none."""
    rule_cascade = build_cascade(rules.select("key"), universe)
    allow_cascade = build_cascade(
        rules.filter("allows").select("key"), rules.select("key")
    )

    def to_rule_struct(key: Column) -> Column:
        host_length = F.length(substring_index(key, "/", 1)).alias("host_length")
        verdict = (
            when(allow_cascade.contains(key), "allow")
            .otherwise("block")
            .alias("verdict")
        )
        return struct(
            F.length(key).alias("length"), host_length, key.alias("key"), verdict
        )

    return array_max(transform(F.filter(keys, rule_cascade.contains), to_rule_struct))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate the rest by key."""
    host = _ascii_lower(col("host"))
    path = or_empty("path")
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid & col("verdict").isin(*VERDICTS))
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("n_labels"),
            F.length(path).alias("path_length"),
        )
        .agg(bool_and(col("verdict") == "allow").alias("allows"))
    )


def _candidate_rule_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Return every key that a matching rule could have, with shorter host suffixes first."""
    suffixes = array_distinct(
        array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    )
    prefixes = array_distinct(
        transform(lit(path_lengths), lambda length: left(path, length))
    )
    keys = transform(
        suffixes,
        lambda suffix: transform(prefixes, lambda prefix: concat(suffix, prefix)),
    )
    return flatten(keys)
