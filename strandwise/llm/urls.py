"""Allow or block URLs using an arbitrarily large set of host and path rules.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that start with a prefix
form one interval. URLs and interval endpoints are sorted together, and a sweep line tracks the stack of
open intervals. The first sweep matches each URL to the rule hosts that cover it, and the second matches
its path to the rules of each such host. Neither side is broadcast, and only built-in Spark functions are used.
"""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    last,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from strandwise.llm.expressions import let, literal, literal_table
from strandwise.operators.distribution import get_task_count
from strandwise.sources.workspace import scratch_table

VERDICTS = ("allow", "block")
SAMPLES_PER_RANGE = 16


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from (verdict, host, path) tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return literal_table(spark, rows, "verdict: string, host: string, path: string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased, and includes any
    user and port. The path continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule takes precedence, then the longer host, then ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty, and
    rules without a host or a known verdict are ignored. Duplicate pages are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    precedence = "length(host || path) AS size, length(host) AS reach"
    rules = scratch_table(
        rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _reversed_host_key("host").alias("site"),
            "path",
            expr(f"struct({precedence}, host || path AS rule, verdict) AS rule"),
        )
    )
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group_idx), lit(""))
        for group_idx in (1, 2)
    )
    # Duplicate rows are counted and resolved once per input partition, which bounds the size of any one group.
    url = struct(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        spark_partition_id().alias("reader"),
    )
    urls = scratch_table(pages.select(url.alias("url")))

    host_prefixes = rules.selectExpr("site AS key", "site AS value").distinct()
    host_matches = match_prefixes(
        urls.withColumn("key", _reversed_host_key("url.host")), host_prefixes
    )
    probes = scratch_table(
        host_matches.select("url", posexplode_outer("stack").alias("level", "site"))
    )

    path_prefixes = rules.selectExpr("concat(site, '#', path) AS key", "rule AS value")
    path_matches = match_prefixes(
        probes.selectExpr(
            "url", "level", "concat_ws('#', coalesce(site, ''), url.path) AS key"
        ),
        path_prefixes,
    )
    return (
        path_matches.groupBy("url")
        .agg(
            expr("max(try_element_at(stack, -1)) AS best"),
            expr("count_if(coalesce(level, 0) = 0) AS copies"),
        )
        .withColumn("copy", expr("explode(sequence(1L, copies))"))
        .select("url.page_id", "url.host", "url.path", "best.rule", "best.verdict")
        .fillna({"verdict": default})
    )


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``value`` of every prefix that matches the row's ``key``, shortest first.

    ``prefixes`` must have distinct keys. The key space is range-partitioned and each range is swept
    independently, so a prefix opens and closes in every range that its interval overlaps. Any two intervals
    are either nested or disjoint, so level *n* of the stack is the last interval opened at depth *n*.
    """
    salt = xxhash64(*probes.columns)
    num_partitions = get_task_count(probes.sparkSession)
    get_range_id = _build_range_partitioner(
        probes.select("key", salt.alias("tie")), num_partitions
    )
    # Byte 0xFF never occurs in UTF-8, so the end key sorts after every key that starts with the prefix.
    start = col("key")
    end = concat("key", lit(b"\xff").cast("string"))
    min_salt = lit(None).cast("long")
    endpoints = prefixes.select(
        explode(
            sequence(get_range_id(start, min_salt), get_range_id(end, min_salt))
        ).alias("range"),
        start.alias("opens"),
        end.alias("closes"),
        "value",
    ).selectExpr("range", "value", "stack(2, opens, 1, closes, -1) AS (key, step)")

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    [(max_depth,)] = (
        endpoints.select(depth.alias("depth")).agg(F.max("depth")).collect()
    )
    levels = [
        last(
            expr(f"if(step = 1 AND depth = {level + 1}, value, NULL)"), ignorenulls=True
        ).over(running_window)
        for level in range(max_depth or 1)
    ]
    return (
        probes.withColumns({"range": get_range_id(col("key"), salt), "step": lit(0)})
        .unionByName(endpoints, allowMissingColumns=True)
        .repartitionById(num_partitions, "range")
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(array(*levels), 1, col("depth")))
        .filter("step = 0")
        .select(*probes.columns, "stack")
    )


def _build_range_partitioner(
    salted_keys: DataFrame, num_ranges: int
) -> Callable[[Column, Column], Column]:
    """Return a function that maps a key and salt to one of ``num_ranges`` ranges by binary search of their boundaries.

    The salt (column ``tie``) is a hash that spreads a hot key across ranges. The boundaries come from a small
    sample of ``salted_keys`` and affect only load balancing, not correctness.
    """
    sample = sorted(
        salted_keys.orderBy(xxhash64("tie"))
        .limit(SAMPLES_PER_RANGE * num_ranges)
        .collect()
    )
    split_points = [
        sample[i * len(sample) // num_ranges].asDict()
        for i in range(1, num_ranges)
        if sample
    ]
    boundaries = sort_array(
        literal(split_points, "array<struct<key: string, tie: long>>")
    )
    strides = lit([1 << power for power in range(num_ranges.bit_length(), -1, -1)])

    def binary_search(salted_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= salted_key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return lambda key, salt: let(
        struct(key.alias("key"), salt.alias("tie")), binary_search
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host_col: str) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``. The trailing dot stops ``example.org`` matching ``examples.org``."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))
