"""URL filtering by host and path rules, as a sort-merge range join.

Host names are compared with their labels reversed (`blog.example.net` becomes
`net.example.blog.`), so a rule for a host and all its subdomains is one
interval of keys. Intervals of different rules are either nested or apart.
Between two neighbouring interval ends the same stack of nested rules is
active. Rule ends and URLs are sorted together, and each URL takes the stack
of the last rule end before it, then the longest active rule whose path its
own path starts with.

The sort is range-partitioned on (host key, path, id), so a host with a third
of all pages is spread over many partitions. The stack in force at the start of
a partition is carried over from the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmworks.functions.columns import lower_ascii
from crmworks.session import cut_lineage
from crmworks.sources.tables import read_table

#: Host, path and verdict of the rules applied by `url_verdicts`.
SITE_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def host_of(url: Column) -> Column:
    """Lower-cased text between the first `://` and the next `/`, `?` or `#`; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Text after the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_ends(rules: DataFrame) -> DataFrame:
    """One row per start and end of a rule host's interval, with the rules active from there on."""
    by_host = (rules.where(F.col("host") != "")
               .select(F.concat_ws(".", _labels(F.col("host"))).alias("rule_host"),
                       F.struct(F.length(F.concat("host", "path")).alias("length"),
                                F.concat("host", "path").alias("rule"), "path", "verdict").alias("active"))
               .groupBy("rule_host").agg(F.collect_set("active").alias("own")))
    labels = F.split("rule_host", r"\.")
    around = (by_host.select("rule_host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth"))
              .select("rule_host", F.concat_ws(".", F.slice(labels, F.lit(1), F.col("depth"))).alias("outer_host")))
    nested = around.join(by_host.select(F.col("rule_host").alias("outer_host"), "own"), "outer_host")
    stacks = nested.groupBy("rule_host").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer_host") != F.col("rule_host"), F.col("own")))).alias("after"))
    # '/' follows '.', so [host + '.', host + '/') holds exactly the keys that start with host + '.'
    return stacks.select(F.explode(F.array(
        F.struct(F.concat("rule_host", F.lit(".")).alias("key"), F.col("inside").alias("stack")),
        F.struct(F.concat("rule_host", F.lit("/")).alias("key"), F.col("after").alias("stack")))).alias("end")
    ).select("end.*")


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page by the longest fitting rule.

    `pages` has page_id and url, `rules` has host, path and verdict; other
    columns are ignored. Returns page_id, host, path, rule (host and path of the
    deciding rule, NULL if none fits) and verdict (`default` if none fits), one
    row per input row, repeated rows included. A NULL url, or one without
    `://`, has an empty host and path. Rules with a NULL or empty host are
    ignored. Of two rules for the same host and path, `block` wins.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn("key", F.concat(F.concat_ws(".", _labels(F.col("host"))), F.lit(".")))
    events = urls.withColumn("is_url", F.lit(1)).unionByName(
        _rule_ends(rules).withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(events.repartitionByRange(n, "key", "is_url", "path", "page_id")
                         .withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("part")
               .agg(F.max_by("stack", F.when(F.col("is_url") == 0, F.col("key"))).alias("last_stack"))
               .select("part", F.last("last_stack", ignorenulls=True).over(before).alias("carried")))
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = placed.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_url = 1")
    stack = F.coalesce("stack", "carried", F.array())
    return (swept.join(F.broadcast(carried), "part")  # one row per partition of the sort
            .withColumn("fits", F.array_max(F.filter(stack, lambda r: F.col("path").startswith(r["path"]))))
            .select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every crawled page by the site rules."""
    return apply_url_rules(read_table(spark, base, "pages", ["page_id", "url"]), spark.sql(SITE_RULES))
