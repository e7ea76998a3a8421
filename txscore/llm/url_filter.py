"""URL filtering with explicit rules and a learnt tree of path templates, using only DataFrame functions.

Each host's paths form a tree, which is generalised top-down. At each node:

1. A segment shared by enough paths gets its own branch, even if it is numeric. In other segments, numbers and
   hexadecimal ids are masked as `{n}` and `{id}`, and segments that are still rare become `*`.
2. Branches whose labels do not differ significantly from their siblings' are merged into `*`. Those that differ in the
   same direction are tested against each other, and merged into `{cleaner}` or `{worse}` if they are similar.
3. Merged branches form a single node, so their subtrees are pooled before the next level is tested.

A template is blocked if its bad label rate, smoothed towards the host and corpus rates, reaches a threshold.

A level where all branches merge does not affect the levels below it. Each iteration therefore tests all levels under
a node at once and splits at the first significant one, so the iteration count depends on the number of nested splits
rather than on path depth. Iterations are aggregations and joins over distinct addresses (host and path), so no task
has to hold a host's entire tree.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    left,
    lit,
    log,
    max_by,
    nvl,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
)

from txscore.llm.corpus import ascii_lower, salted_left_join
from txscore.llm.scratch import Scratch, materialize
from txscore.runtime import fits_broadcast
from txscore.sources.tables import create_constant_table

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
)
WILDCARD = "*"
ADDRESS_KEY = ["host", "path"]
LEVEL_KEY = ["node", "depth"]


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A segment stays literal if it occurs in at least `min_paths` distinct paths. A branch stays separate from k siblings
    if its squared two-proportion z-statistic is at least `min_z`^2 + 2 ln k, which corrects for multiple testing.
    `prior_labels` is the smoothing weight (pseudo-count) of the parent level. A template is blocked if its smoothed
    bad label rate is at least `max_bad_share`.
    """

    min_paths: int = 3
    min_z: float = 2.58
    prior_labels: float = 5.0
    max_bad_share: float = 0.6


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules with columns `verdict` (allow or block), `host` and `path`."""
    return create_constant_table(
        spark, rules, "verdict string, host string, path string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `bad_share` for each row of `pages`.

    `pages` has columns `page_id` and `url`. The host follows the first `://` and is ASCII-lowercased. Host and path
    are empty if the URL is null or has no `://`. A rule matches its host and that host's subdomains by path prefix.
    The longest matching rule wins, and block takes precedence over allow on ties. Rules with a null field or an
    unknown verdict are ignored. If no rule matches, the template determines the verdict. URL length and depth are
    unlimited, and duplicate rows are preserved.

    `labels` (`page_id`, boolean `bad`) may cover any subset of the pages. Each distinct address is one example, which
    is bad if any of its labels is. Hosts without labels and URLs without a host are allowed by default.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, HOST_AND_PATH_PATTERN, group_index)
        for group_index in (1, 2)
    )
    page_labels = labels.groupBy("page_id").agg(
        F.max(col("bad").cast("boolean")).alias("bad")
    )
    with Scratch(pages.sparkSession) as scratch:
        parsed = scratch.store(
            pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
        )
        labelled = parsed.join(page_labels, "page_id", "left")
        addresses = scratch.store(
            labelled.groupBy(*ADDRESS_KEY).agg(F.max("bad").alias("bad"))
        )
        scored = _score_templates(addresses, settings, scratch).join(
            _match_longest_rules(addresses, rules), ADDRESS_KEY, "left"
        )

        is_blocked = (col("bad_share") >= settings.max_bad_share) & (col("host") != "")
        verdict = coalesce(
            "verdict", when(is_blocked, "block").otherwise("allow")
        ).alias("verdict")
        verdicts = scored.select(*ADDRESS_KEY, "rule", verdict, "template", "bad_share")
        return materialize(
            salted_left_join(parsed, verdicts, ADDRESS_KEY, spread_by="page_id")
        )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each address that matches a rule.

    Each address is expanded to its host's domain suffixes, and its path is truncated to each prefix length used by
    that domain's rules. This equi-join never pairs it with non-matching rules, however many the domain has.
    """
    valid_rules = rules.filter(col("verdict").isin("allow", "block")).dropna(
        subset=ADDRESS_KEY
    )
    valid_rules = valid_rules.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    )
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    can_broadcast = fits_broadcast(valid_rules)
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    domains = array_distinct(
        array(
            *(substring_index("host", ".", -count) for count in range(1, max_depth + 1))
        )
    )
    by_domain = salted_left_join(
        addresses.select(*ADDRESS_KEY, explode(domains).alias("domain")),
        prefix_lengths,
        ["domain"],
        "path",
        can_broadcast,
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    candidates = salted_left_join(
        by_domain.withColumn("prefix", explode(prefixes)),
        valid_rules,
        ["domain", "prefix"],
        "path",
        can_broadcast,
    )

    rule = concat("domain", "prefix")
    longest = F.max(struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "longest"
    )
    matched = candidates.filter(isnotnull("verdict")).groupBy(*ADDRESS_KEY).agg(longest)
    return matched.select(*ADDRESS_KEY, "longest.rule", "longest.verdict")


def _score_templates(
    addresses: DataFrame, settings: TreeSettings, scratch: Scratch
) -> DataFrame:
    """Return each address with its `template` and the template's smoothed `bad_share` (null for unlabelled hosts)."""
    keyed = addresses.withColumns({"leaf": _key("host", "path"), "node": _key("host")})
    exploded_path = posexplode(split("path", "/")).alias("depth", "segment")
    path_segments = scratch.store(keyed.select("leaf", "node", "bad", exploded_path))
    split_branches = _get_split_branches(path_segments, settings, scratch)

    # A template groups the paths that have the same final node and the same number of segments.
    last_nodes = split_branches.groupBy("leaf").agg(
        max_by("node", "depth").alias("last_node")
    )
    group_key = _key(F.hex(nvl("last_node", "node")), size(split("path", "/"))).alias(
        "group"
    )
    assignments = scratch.store(
        keyed.join(last_nodes, "leaf", "left").select(
            *ADDRESS_KEY, "leaf", "bad", group_key
        )
    )
    group_segments = path_segments.join(
        assignments.select("leaf", "group"), "leaf"
    ).join(split_branches.drop("node"), ["leaf", "depth"], "left")
    label_counts = assignments.groupBy("host", "group").agg(*_label_count_aggregates())
    templates = scratch.store(
        label_counts.join(
            _build_template_names(group_segments, settings.min_paths), "group"
        )
    )

    n, n_bad = (
        total or 0 for total in templates.agg(F.sum("n"), F.sum("n_bad")).first()
    )
    scored = salted_left_join(
        templates,
        _aggregate_totals(templates, ["host"], "host_"),
        ["host"],
        spread_by="group",
    )
    bad_share = lit((n_bad + 1) / (n + 2))
    for prefix in ("host_", ""):
        smoothed_bad = col(f"{prefix}n_bad") + settings.prior_labels * bad_share
        bad_share = try_divide(smoothed_bad, col(f"{prefix}n") + settings.prior_labels)
    scored = scored.select(
        "group", "template", when(col("host_n") > 0, bad_share).alias("bad_share")
    )
    return salted_left_join(assignments, scored, ["group"], spread_by="leaf").select(
        *ADDRESS_KEY, "template", "bad_share"
    )


def _get_split_branches(
    path_segments: DataFrame, settings: TreeSettings, scratch: Scratch
) -> DataFrame:
    """Return one row per split along each path: the path's `leaf`, the `depth`, and the branch's `name` and `node`."""
    branch_dfs = [
        create_constant_table(
            path_segments.sparkSession,
            [],
            "leaf binary, depth int, name string, node binary",
        )
    ]
    while (splits := _get_first_splits(path_segments, settings, scratch)) is not None:
        matched = salted_left_join(
            path_segments, splits, [*LEVEL_KEY, "segment"], spread_by="leaf"
        ).filter(isnotnull("name"))
        child_key = _key(F.hex("node"), "depth", "name").alias("node")
        branch_dfs.append(
            scratch.store(matched.select("leaf", "depth", "name", child_key))
        )
        reassigned = path_segments.drop("node").join(
            branch_dfs[-1].selectExpr("leaf", "node", "depth AS split_depth"), "leaf"
        )
        path_segments = scratch.store(
            reassigned.filter("depth > split_depth").drop("split_depth")
        )
    return reduce(DataFrame.union, branch_dfs)


def _get_first_splits(
    path_segments: DataFrame, settings: TreeSettings, scratch: Scratch
) -> DataFrame | None:
    """Return each `segment`'s branch `name` at the first `depth` that splits its `node`, or None if no node splits."""
    is_frequent = col("paths") >= settings.min_paths
    segments = path_segments.groupBy(*LEVEL_KEY, "segment").agg(
        F.count("*").alias("paths"), *_label_count_aggregates()
    )
    segments = scratch.store(
        segments.withColumn(
            "shape", when(is_frequent, col("segment")).otherwise(_mask_segment_ids())
        )
    )
    sums = (F.sum(name).alias(name) for name in ("paths", "n", "n_bad"))
    shapes = segments.groupBy(*LEVEL_KEY, "shape").agg(*sums)
    shapes = shapes.withColumn(
        "branch", when(is_frequent, col("shape")).otherwise(WILDCARD)
    )

    tested = _compare_to_siblings(
        scratch.store(_aggregate_totals(shapes, [*LEVEL_KEY, "branch"])),
        LEVEL_KEY,
        settings.min_z,
    )
    side = (
        when(col("sign") > 0, "{worse}")
        .when(col("sign") < 0, "{cleaner}")
        .otherwise(WILDCARD)
    )
    classified = scratch.store(
        tested.select(*LEVEL_KEY, "branch", "n", "n_bad", side.alias("side"))
    )
    significant = classified.filter(col("side") != WILDCARD)
    if significant.isEmpty():
        return None

    split_depths = significant.groupBy("node").agg(F.min("depth").alias("split_depth"))
    split_branches = scratch.store(
        salted_left_join(classified, split_depths, ["node"], spread_by="branch").filter(
            "depth = split_depth"
        )
    )
    is_separate = (
        (col("side") != WILDCARD)
        & (col("branch") != WILDCARD)
        & (col("alone") | (col("sign") != 0))
    )
    name = when(is_separate, col("branch")).otherwise(col("side")).alias("name")
    branch_names = _compare_to_siblings(
        split_branches, [*LEVEL_KEY, "side"], settings.min_z
    ).select(*LEVEL_KEY, "branch", name)
    shape_names = salted_left_join(
        shapes, branch_names, [*LEVEL_KEY, "branch"], spread_by="shape"
    ).select(*LEVEL_KEY, "shape", "name")
    return salted_left_join(
        segments, shape_names, [*LEVEL_KEY, "shape"], spread_by="segment"
    ).select(*LEVEL_KEY, "segment", "name")


def _compare_to_siblings(
    branches: DataFrame, group_cols: list[str], min_z: float
) -> DataFrame:
    """Add `alone` (no siblings) and `sign`: 1 or -1 if the bad rate is significantly above or below theirs, else 0."""
    with_totals = salted_left_join(
        branches,
        _aggregate_totals(branches, group_cols, "all_"),
        group_cols,
        spread_by="branch",
    )
    n, n_bad, all_n, all_n_bad = (
        col(name).cast("double") for name in ("n", "n_bad", "all_n", "all_n_bad")
    )
    pooled_rate = try_divide(all_n_bad, all_n)
    z = try_divide(
        (n_bad - n * pooled_rate) * sqrt(all_n),
        sqrt(pooled_rate * (1 - pooled_rate) * n * (all_n - n)),
    )
    sign = when(
        z * z >= min_z**2 + 2 * log(col("all_members") - 1), signum(z)
    ).otherwise(0)
    return with_totals.withColumns({"sign": sign, "alone": col("all_members") == 1})


def _build_template_names(path_segments: DataFrame, min_paths: int) -> DataFrame:
    """Build each `group`'s `template` from the branch `name` at split levels and the common segment elsewhere."""

    def common_value(value: Column) -> Column:
        has_support = (F.count("*") >= min_paths) | (F.max(value) == "")
        return when(has_support & (F.min(value) == F.max(value)), F.max(value))

    name = coalesce(
        F.max("name"),
        common_value(col("segment")),
        common_value(_mask_segment_ids()),
        lit(WILDCARD),
    ).alias("name")
    sorted_levels = sort_array(collect_list(struct("depth", "name")))
    levels = path_segments.groupBy("group", "depth").agg(name)
    return levels.groupBy("group").agg(
        array_join(sorted_levels["name"], "/").alias("template")
    )


def _mask_segment_ids() -> Column:
    return regexp_replace(
        regexp_replace("segment", HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _label_count_aggregates() -> tuple[Column, Column]:
    return F.count("bad").alias("n"), count_if("bad").alias("n_bad")


def _aggregate_totals(df: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    sums = (F.sum(name).alias(prefix + name) for name in ("n", "n_bad"))
    return df.groupBy(*keys).agg(*sums, F.count("*").alias(f"{prefix}members"))


def _key(*parts: Column | str) -> Column:
    """Build a 128-bit hash key, which avoids repeating a long path on each of its segment rows."""
    return unhex(substring(sha2(concat_ws("/", *parts), 256), 1, 32))
