"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host and the beginning of a path, and covers that host and its subdomains.
Its canonical key is the host's labels in reverse, then the path, so that all URLs under
the rule follow its key directly in sorted order: the prefix is an interval. URLs and rules
are sorted together and swept once. The state of the sweep is the stack of rules in whose
intervals the last rule's key lies; from it, the rules that ended before the URL are popped.

The sorted keys are cut into shares of about equal size, also between equal keys, so that a
host or page with a third of all URLs is swept by many tasks. A rule lies in one share only;
what a share needs from those before it is the stack with which they ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstat.llm.store import stored

#: Ends the host part of a key; sorts before everything that a label may hold.
BREAK = "\x01"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(BREAK), path)


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has (host, path, verdict), each host and path once. A rule fits a URL if the
    URL's host is the rule's or a subdomain of it and the URL's path begins with the
    rule's. The longest rule (host and path together) that fits gives the verdict; none
    fits: ``default``, and a null rule. A null URL, or one without ``://``, has an empty
    host and path. Repeated pages give one row each, and no pages none.
    """
    keys = rules.select(
        _key(F.split("host", r"\."), F.col("path")).alias("key"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    # The stack at a rule: the rules whose keys begin its own, itself last.
    prefixes = keys.select(F.col("key").alias("top"), F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    stacks = (
        prefixes.join(keys, "key").groupBy("top")
        .agg(F.sort_array(F.collect_list(F.struct("key", "rule", "verdict"))).alias("stack"))
    )
    depth = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0))).first()[0]

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    labels = F.split("host", r"\.")
    # One key for the host itself and each domain above it that a rule could name.
    levels = F.sequence(F.lit(1), F.greatest(F.least(F.size(labels), F.lit(depth)), F.lit(1)))
    of_urls = urls.select(
        "page_id", "host", "path", "row",
        F.explode(F.transform(levels, lambda n: _key(F.slice(labels, -n, n), F.col("path")))).alias("key"),
    )
    of_rules = stacks.select(F.col("top").alias("key"), "stack")
    # Rules have no row, and so come before the URLs of the same key.
    in_order = of_urls.unionByName(of_rules, allowMissingColumns=True).repartitionByRange("key", "row")
    swept = stored(in_order.withColumn("share", F.spark_partition_id()), "url-sweep")
    ends = swept.where("row is null").groupBy("share").agg(F.max_by("stack", "key").alias("end"))
    before = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)  # a row for each share
    openings = (
        swept.select("share").distinct().join(ends, "share", "left")
        .select("share", F.last("end", ignorenulls=True).over(before).alias("opening"))
    )
    sweep = Window.partitionBy("share").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        swept.withColumn("seen", F.last("stack", ignorenulls=True).over(sweep)).where("row is not null")
        .join(openings, "share").withColumn("seen", F.coalesce("seen", "opening"))
    )
    active = F.filter("seen", lambda rule: F.startswith(F.col("key"), rule["key"]))
    best = F.max(F.struct(F.length("active.rule").alias("n"), F.col("active.rule"), F.col("active.verdict")))
    return (
        found.select("page_id", "host", "path", "row", F.try_element_at(active, F.lit(-1)).alias("active"))
        .groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
