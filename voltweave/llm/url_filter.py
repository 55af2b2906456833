"""Allow or block URLs by host and path, using Bloom filter cascades instead of joins."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.llm.bloom import Cascade
from voltweave.plans.workspace import materialise, materialise_if_needed

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_TYPE = "struct<length:int,blocks:boolean,key:string>"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lower-casing A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule key with its host label count, path length and block flag."""
    host = F.translate("host", _UPPER, _UPPER.lower())
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        F.col("verdict").isin("allow", "block")
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    return valid_rules.groupBy(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).agg(F.max(F.col("verdict") == "block").alias("blocks"))


def _build_candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a key from the host suffix and path prefix for each (label count, path length)."""
    shape_array = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )

    def build_key(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(suffix, F.substring("path", 1, shape[1]))

    return F.transform(shape_array, build_key)


def _find_longest_match(urls: DataFrame, url_count: int, rules: DataFrame) -> Column:
    """Build rule cascades over all candidate keys of ``urls`` and probe for the longest match."""
    shapes = sorted(rules.select("labels", "path_length").distinct().collect())
    keys = _build_candidate_keys(shapes)
    universe = urls.select(F.explode(keys).alias("key"))
    rule_cascade = Cascade.build(rules.select("key"), universe, url_count * len(shapes))
    block_cascade = Cascade.build(
        rules.filter("blocks").select("key"), rules.select("key"), rules.count()
    )

    def build_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            block_cascade.contains(key).alias("blocks"),
            key.alias("key"),
        )

    return F.array_max(
        F.transform(F.filter(keys, lambda key: rule_cascade.contains(key)), build_match)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest matching rule
    takes precedence; ties and conflicts resolve to block. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    The cascades are built over every candidate key of ``pages``, so results are exact without
    shuffling the pages. More than ``rules_per_pass`` rules are applied in multiple passes to limit
    the data sent to each task.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules
    without a host or a valid verdict are ignored, and a null path matches all paths. Duplicate
    rows are evaluated independently, and either input may be empty.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict must be 'allow' or 'block'")
    rule_keys = materialise(_build_rule_keys(rules), "rules")
    num_passes = math.ceil(rule_keys.count() / rules_per_pass)
    url_parts = {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    urls = materialise_if_needed(pages.select(url_col), "urls").withColumns(url_parts)
    url_count = urls.count()
    result = pages.withColumns({**url_parts, "rule": F.lit(None).cast(_MATCH_TYPE)})
    for pass_idx in range(num_passes):
        rule_batch = rule_keys.filter(F.pmod(F.xxhash64("key"), num_passes) == pass_idx)
        result = materialise(result, "judged") if pass_idx else result
        match = _find_longest_match(urls, url_count, rule_batch)
        result = result.withColumn("rule", F.greatest("rule", match))
    is_blocked = F.coalesce("rule.blocks", F.lit(default == "block"))
    return result.withColumns(
        {
            "rule": F.col("rule.key"),
            "verdict": F.when(is_blocked, "block").otherwise("allow"),
        }
    )
