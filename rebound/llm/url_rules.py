"""Judging page addresses by a list of host and path rules.

Each address is spelled out as the hosts and folders that a rule could name: its host
and all parent domains, each with the leading folders of its path.  These meet the rules
on a short prefix of a digest; the full digest and the rest of the path then confirm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.native_text import lower_ascii
from rebound.llm.tables import broadcast_if_small, read, stage

#: The rules in force: host, path, action.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to ``urls(url)``; both are empty for a null or an address without ``://``."""
    rest = F.expr("if(contains(url, '://'), substring(url, instr(url, '://') + 3), '')")
    return urls.withColumn("rest", F.coalesce(rest, F.lit(""))).withColumns({
        "host": lower_ascii(F.regexp_extract("rest", "^[^/?#]*", 0)),
        "path": F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1)}).drop("rest")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each distinct address of ``urls(url)`` under ``rules(host, path, action)``.

    A rule fits its host and all subdomains if the path starts with the rule's.  The rule with the longest
    text wins, then the one with the longest host, then ``block``.  Rules with a null are ignored.  Returns
    ``url, host, path, rule, verdict``; where no rule fits, ``rule`` is null and the verdict is ``default``.
    """
    rules = rules.dropna(subset=["host", "path", "action"]).select(
        lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "action",
        F.regexp_extract("path", "^.*/", 0).alias("folder"))
    rules = stage(rules.withColumn("digest", F.sha2(F.concat_ws("|", "rule_host", "folder"), 256)).withColumn(
        "prefix", F.substring("digest", 1, 8)), "rules")
    size = rules.agg(F.count("*"), F.max(F.size(F.split("rule_host", "[.]"))), F.max(F.size(F.split("folder", "/")))).first()
    known = url_parts(urls.select("url").distinct())
    spelled = known.select("url", "path", F.expr(f"""flatten(transform(
        sequence(1, least(size(split(host, '[.]')), {size[1] or 1})), h -> transform(
        sequence(0, least(size(split(path, '/')) - 1, {size[2] or 1})), p -> sha2(concat_ws('|',
            substring_index(host, '.', -h), if(p = 0, '', concat(substring_index(path, '/', p), '/'))), 256))))""")
        .alias("digests")).select("url", "path", F.explode("digests").alias("own"))
    fits = ((F.substring("own", 1, 8) == F.col("prefix")) & (F.col("own") == F.col("digest"))
            & spelled["path"].startswith(rules["rule_path"]))
    text = F.concat("rule_host", "rule_path")
    best = spelled.join(broadcast_if_small(rules, size[0]), fits).groupBy("url").agg(F.max(F.struct(
        F.length(text), F.length("rule_host"), F.col("action").alias("action"), text.alias("rule"))).alias("best"))
    return known.join(best.withColumnRenamed("url", "same"), F.col("url") == F.col("same"), "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read(spark, root, "pages").select("page_id", F.col("url").alias("page_url"))
    judged = judge_urls(pages.select(F.col("page_url").alias("url")),
                        spark.createDataFrame(RULES, "host string, path string, action string"))
    return pages.join(judged, F.col("page_url").eqNullSafe(F.col("url"))).select("page_id", "host", "path", "rule", "verdict")
