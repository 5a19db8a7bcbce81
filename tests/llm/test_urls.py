import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit, spark_partition_id

from strandwise.llm import jobs, jobs_sql
from strandwise.llm.urls import apply_url_rules, build_rule_table, match_prefixes
from tests.llm.corpus import assert_no_python_udfs
from tests.support import assert_matches_sql, assert_same_rows, configured

# All hosts here are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "a.org/no-scheme",
    "://",
    "HTTP://B.A.ORG/X",
    "http://a.org",
    "http://a.org?to=/x",
    "http://a.org#/x",
    "http://a.org:80/x",
    "http://ba.org/x",
    "http://a.org./x",
    "http://.a..org/x\n",
    "http://É.org/\U0010ffffy?next=http://com/",
    "http://a.org/" + "x" * 100_000,
]


def make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string()})
    pages_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "key", "stack"], lit(1))
    ).repartition(3)


def reference_verdict(url, rules, default):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def test_report_matches_sql(spark, data_dir):
    report_df = jobs.url_verdicts(spark, data_dir)
    assert_no_python_udfs(report_df)
    assert_matches_sql(report_df, jobs_sql.URL_VERDICTS, data_dir)


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_depth):
        subdomains = rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(0, max_depth))
        host = ".".join([*subdomains, rng.choice(["org", "com"])])
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, max_depth + 1)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(150)
    ] + [("allow", "a.org", "")]
    invalid_rules = [
        (None, "org", "/"),
        ("maybe", "com", ""),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_URLS,
                *["https://" + "".join(generate_host_and_path(4)) for _ in range(600)],
            ]
        )
    ]
    rows += [(None, "http://a.org/x")] * 300
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows),
        build_rule_table(spark, rules + invalid_rules),
        default="block",
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *reference_verdict(url, rules, "block")) for page_id, url in rows],
    )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr(
        "id", "if(id % 2 = 0, 'org.hot.', 'org.' || id) AS key"
    )
    prefixes_df = spark.sql(
        "SELECT key, key AS value FROM VALUES ('org.'), ('org.hot.'), ('net.') AS prefixes (key)"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matched_pdf = (
            match_prefixes(skewed_df, prefixes_df)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert matched_pdf["task"].value_counts().max() < 3000
    assert matched_pdf["stack"].map(tuple).value_counts().to_dict() == {
        ("org.",): 4000,
        ("org.", "org.hot."): 4000,
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), build_rule_table(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a.org/")]), build_rule_table(spark, [])
    )
    assert_same_rows(unmatched_df, [(1, "a.org", "/", None, "allow")])
