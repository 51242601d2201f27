"""URL filtering by host and path rules, as a sort-merge range join.

A host is written with its labels reversed (``m.example.com`` is
``com.example.m.``), so a rule's host and all its subdomains are one interval
of keys. Intervals nest. Where one starts or ends, the stack of rules whose
interval is open changes; these stacks are sorted among the pages' keys, and a
running window gives each page the stack at its place. The page then takes the
longest rule on it whose path fits.

Pages are dealt over many sweeps by a hash, so a host with a third of all pages
is no hot spot; each sweep gets its own copy of the stacks. The rules are thus
copied ``sweeps`` times, which suits lists that are small beside the pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table

DEFAULT_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_host(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for a null url or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path from the host's end up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``(action, rule, host, path)`` from pairs like ``("block", "example.com/de/")``."""
    rows = F.array(*[F.struct(F.lit(a).alias("action"), F.lit(r).alias("rule")) for a, r in rules])
    slash = F.instr("rule", "/")
    return (spark.range(1).select(F.inline(rows))
            .withColumn("host", F.when(slash > 0, F.expr("left(rule, instr(rule, '/') - 1)")).otherwise(F.col("rule")))
            .withColumn("path", F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit(""))))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``(at, stack)``: the rules that are open from key ``at`` up to the next row's."""
    rules = rules.withColumn("labels", _labels(F.col("host"))).withColumn("key", _key(F.col("labels")))
    hosts = rules.select("key", "labels").distinct()
    above = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: _key(F.slice("labels", 1, n)))
    rule = F.struct(F.length("rule").alias("size"), "rule", "action", "path")
    open_here = (hosts.select(F.col("key").alias("own"), F.explode(above).alias("key"))
                 .join(rules.select("key", rule.alias("r")), "key")
                 .groupBy("own").agg(F.collect_list("r").alias("inside"),
                                     F.collect_list(F.when(F.col("key") != F.col("own"), F.col("r"))).alias("outside")))
    # "/" follows "." in code order and is in no host, so it ends the keys that start with the host's.
    end = F.concat(F.expr("left(own, length(own) - 1)"), F.lit("/"))
    return (open_here.select(F.col("own").alias("at"), F.col("inside").alias("stack"))
            .unionByName(open_here.select(end.alias("at"), F.col("outside").alias("stack"))))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting rule decides. Without one, ``rule`` is null and the
    verdict is ``default``. Repeated rows are judged each on its own, and other
    columns of ``pages`` are ignored.
    """
    sweeps = sweeps or 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stacks = rule_stacks(rules)
    none = F.lit(None)
    kind = stacks.schema["stack"].dataType
    marks = stacks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"), "at",
                          F.lit(0).alias("page"), "stack", none.cast("long").alias("page_id"),
                          none.cast("string").alias("host"), none.cast("string").alias("path"))
    urls = (pages.select(F.col("page_id").cast("long"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .select(F.pmod(F.xxhash64("page_id", "path"), F.lit(sweeps)).alias("sweep"), _key(_labels(F.col("host"))).alias("at"),
                    F.lit(1).alias("page"), none.cast(kind).alias("stack"), "page_id", "host", "path"))
    sweep = Window.partitionBy("sweep").orderBy("at", "page").rowsBetween(Window.unboundedPreceding, 0)
    judged = marks.unionByName(urls).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("page = 1")
    best = F.array_max(F.filter("stack", lambda r: F.col("path").startswith(r["path"])))
    return (judged.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under the default rules."""
    return filter_urls(read_corpus_table(spark, folder, "pages"), rule_table(spark, DEFAULT_RULES))
