"""Block and allow decisions for web pages that hold for all addresses of a page.

Addresses, their canonical forms, and redirects and declared canonical links between those make up a
graph, and each of its connected components is one page. A block so reaches every alias that no rule
names, unless an alias is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.sources.tables import read_table

#: Rules as (verdict, host, path): each holds for the host with its subdomains, for paths that start so.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host of an address: what follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of an address: what follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, rule) that fits a host and path; null if none does."""
    found = None
    for verdict, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule = F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))
        found = F.when(fits, rule) if found is None else found.when(fits, rule)
    return found if found is not None else F.lit(None).cast("struct<verdict:string,rule:string>")


def canonical_form(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, no ``www.`` or ``m.``, query, ``.html`` or end slash."""
    host = F.regexp_replace(host_of(url), "^(www|m)\\.", "")
    path = F.regexp_replace(path_of(url), "(/index)?(\\.html?)?/*$", "")
    return F.when(host != "", F.concat(host, path))


def resolved(target: Column, page: Column) -> Column:
    """Address without its query that a link on a page leads to; an empty link leads nowhere (null)."""
    site = F.regexp_extract(page, "(?s)^(.*?://[^/?#]*)", 1)
    own, path = path_of(page), F.regexp_extract(target, "(?s)^([^?#]*)", 1)
    folder = F.regexp_extract(own, "(?s)^(.*/)", 1)
    full = (F.when(path == "", own).when(path.startswith("/"), path)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path)))
    # The first step is the empty one before the first slash: ".." never leaves the host.
    steps = F.aggregate(F.split(full, "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return (F.when(target == "", None).when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, "(?s)^(.*?:)//", 1), target))
            .otherwise(F.concat(site, F.array_join(steps, "/"))))


def declared_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links (a, b) between canonical forms, from canonical-link and redirect tags of the pages themselves."""
    html = F.coalesce(F.col(html_column), F.lit(""))
    tags = F.regexp_extract_all(html, F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), 1)
    canonical = F.filter(tags, lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    refresh = F.filter(tags, lambda t: t.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    targets = F.concat(
        F.transform(canonical, lambda t: F.regexp_extract(t, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refresh, lambda t: F.regexp_extract(t, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    return (pages.select(F.col(url_column).alias("_url"), F.explode(targets).alias("_target"))
            .select(canonical_form(F.col("_url")).alias("a"), canonical_form(resolved(F.col("_target"), F.col("_url"))).alias("b"))
            .where("a is not null and b is not null and a != b").distinct())


def judge_addresses(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]],
                    id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict for every page: (id, host, path, rule, verdict, by_alias).

    A page's own rule decides. Without one, a page takes the verdict of its aliases: allow if any is
    explicitly allowed, else block if any is blocked, else allow. ``links`` holds pairs (a, b) of
    canonical forms. Null addresses and those without ``://`` have empty host and path, no aliases,
    and are allowed. Every input row gives one row.
    """
    url = F.col(url_column).cast("string")
    judged = (pages.select(F.col(id_column), url.alias("_url"), host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("_own", matching_rule(F.col("host"), F.col("path"), rules)))
    votes = judged.groupBy("_url").agg(F.max(F.col("_own.verdict") == "allow").alias("allowed"),
                                       F.max(F.col("_own.verdict") == "block").alias("blocked"))
    # An address has "://" and a canonical form has not, so the two never mix.
    spellings = votes.select(F.col("_url").alias("a"), canonical_form(F.col("_url")).alias("b")).where("b is not null")
    aliases = votes.join(connected_components(spellings.unionByName(links.select("a", "b"))), F.col("_url") == F.col("node"))
    decided = aliases.groupBy("component").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    barred = (aliases.select("_url", "component").join(decided.where("blocked and not coalesce(allowed, false)"), "component")
              .select(F.col("_url").alias("_barred")))
    return judged.join(barred, F.col("_url") == F.col("_barred"), "left").select(
        id_column, "host", "path", F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", F.when(F.col("_barred").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        (F.col("_own").isNull() & F.col("_barred").isNotNull()).alias("by_alias"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every crawled page under the standing rules."""
    pages = read_table(spark, folder, "pages")
    return judge_addresses(pages, declared_links(pages), RULES)
