"""Allow and block rules for web pages, by host and path.

Hosts are compared as reversed labels (``com.example.www.``), so a rule covers
one interval of sorted keys: its own host and all subdomains. Rules and pages
are merged in one sorted sweep. Each rule carries the stack of rules that are
open where it starts; a page takes the stack of the last rule before it and
drops the rules that have ended by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.llm.tables import staged
from wirelens.sources.tables import read_table

#: Host, path and verdict of the rules that the web crawl is judged by.
CRAWL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def _host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot; nothing for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides about each page, and its verdict.

    ``pages`` has ``page_id, url``; ``rules`` has ``host, path, verdict``, with
    hosts in lower case. A rule fits its host and all subdomains where the
    URL's path starts with the rule's; an empty host fits any. The rule with
    the longest host and path wins; of equal rules with different verdicts,
    the one that sorts last (``block`` before ``allow``). Returns ``page_id,
    host, path, rule, verdict``: without a rule, null and ``default``. Null
    URLs have an empty host and path. Repeated pages and ids all stay.
    """
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        _host_key(F.col("host")).alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict",
            "path", _host_key(F.col("host")).alias("host_key"),
        ).alias("entry"),
    )
    levels = known.select("key").distinct().withColumn("_labels", F.split("key", r"\."))
    # The rules open at a key are those of its own labels and of every shorter run of them.
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size("_labels") - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice("_labels", 1, n), "."), F.lit("."))),
    )
    opened = levels.select(F.col("key").alias("at"), F.explode(F.array_distinct(prefixes)).alias("key"))
    stacks = opened.join(known, "key").groupBy("at").agg(F.collect_set("entry").alias("stack"))

    host, path = _host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", _host_key(F.col("host")))
    rows = urls.withColumn("is_page", F.lit(True)).unionByName(
        stacks.select(F.col("at").alias("key"), "stack", F.lit(False).alias("is_page")), allowMissingColumns=True
    )
    # Pages of one host may lie in several slices. The slices are stored: each must keep its rows.
    slices = staged(
        rows.repartitionByRange("key", "is_page", "page_id").withColumn("slice", F.spark_partition_id()), "url_slices"
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    last_rule = F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key")))
    opening = slices.groupBy("slice").agg(last_rule.alias("stack")).select(
        "slice", F.last("stack", ignorenulls=True).over(earlier).alias("opening")
    )
    sweep = Window.partitionBy("slice").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = slices.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_page").join(opening, "slice", "left")
    fitting = F.filter(
        F.coalesce("stack", "opening"),
        lambda r: F.col("key").startswith(r["host_key"]) & F.col("path").startswith(r["path"]),
    )
    return swept.withColumn("_won", F.array_max(fitting)).select(
        "page_id", "host", "path", F.col("_won.rule").alias("rule"), F.coalesce("_won.verdict", F.lit(default)).alias("verdict")
    )


def crawl_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the crawl's URL rules on every page."""
    return judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), spark.sql(CRAWL_RULES))
