"""URL filter: explicit host and path rules first, then a tree of path templates per host.

Urls that a rule decides serve as labelled examples for the others. Their
paths become templates: variable segments turn into wildcards, and at every
level of the tree branches whose share of blocked examples does not differ are
merged, so that labelled branches judge unlabelled ones. A template is rejected
when its smoothed share of blocked examples is high.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict on the urls of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or one without ``://``."""
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, part, 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), F.coalesce(F.regexp_extract(url, part, 2), F.lit(""))


def first_fitting(rules: tuple[Rule, ...]) -> Column:
    """Name and verdict of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        found = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(), found).otherwise(chosen)
    return chosen


def template(path: str) -> Column:
    """The path with every segment that holds a digit as a wildcard."""
    return F.regexp_replace(path, r"[^/]*[0-9][^/]*", "*")


def rejected_templates(
    examples: DataFrame, max_branches: int = 50, strength: float = 5.0, max_blocked: float = 0.8
) -> DataFrame:
    """``(host, template)`` of the templates to reject, from ``examples(host, template, blocked, labelled, open)``.

    Each host's tree is walked from the first path segment down. Sibling
    branches merge, with all that lies below them, when their blocked share
    lies within two standard errors of their common share, or when there are
    more than ``max_branches`` of them. Branches without labelled urls join
    them if at least two labelled ones have merged: a single labelled branch
    does not show that its siblings are like it. Such a merged branch judges
    all its urls, and a template with labelled urls judges its own; of several
    judgements the deepest counts. Shares are smoothed by ``strength`` invented
    examples, half of them blocked.
    """
    place, depth, rejected = ["host", "place", "rejected"], 0, []
    counts = [F.sum(name).alias(name) for name in ("blocked", "labelled", "open")]
    tree = examples.select(
        "*",
        F.filter(F.split("template", "/"), lambda name: name != "").alias("names"),
        F.lit("").alias("place"),
        F.lit(False).alias("rejected"),
    )
    while True:
        # A path that ends here is a branch with an empty name.
        tree = tree.withColumn("name", F.coalesce(F.get("names", F.lit(depth)), F.lit("")))
        branches = staged(tree.groupBy(*place, "name").agg(*counts), "url-branches")
        undecided = (F.sum("labelled") > 0) & (F.sum("open") > 0) & ((F.sum("blocked") > 0) | F.col("rejected"))
        places = branches.groupBy(*place).agg(
            undecided.alias("undecided"),
            F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("common"),
            F.count(F.lit(1)).alias("siblings"),
        )
        error = F.sqrt(F.col("common") * (1 - F.col("common")) * F.col("labelled"))
        alike = F.abs(F.col("blocked") - F.col("common") * F.col("labelled")) <= 2 * error
        pool = F.when(alike | (F.col("siblings") > max_branches), "/").otherwise(F.col("name"))
        branches = branches.join(places.where("undecided"), place).withColumn("pool", pool)
        share = (F.sum("blocked") + strength / 2) / (F.sum("labelled") + strength)
        pools = branches.groupBy(*place, "pool").agg(
            (share >= max_blocked).alias("verdict"), (F.count_if(F.col("labelled") > 0) > 1).alias("merged")
        )
        known, ends = F.col("merged") | (F.col("labelled") > 0), F.col("name") == ""
        below = F.concat("place", F.when(F.col("merged"), F.col("pool")).otherwise(F.col("name")), F.lit("/"))
        judged = branches.join(pools, [*place, "pool"]).select(
            *place,
            "name",
            F.when(F.col("merged") | (known & ends), F.col("verdict")).otherwise(F.col("rejected")).alias("now"),
            F.when(known & ~ends, below).alias("below"),
        )
        tree = staged(
            tree.join(judged, [*place, "name"], "left")
            .withColumn("rejected", F.coalesce("now", "rejected"))
            .withColumn("place", F.col("below"))
            .drop("name", "now", "below"),
            "url-templates",
        )
        rejected.append(tree.where(F.col("place").isNull() & F.col("rejected")).select("host", "template"))
        tree, depth = tree.where(F.col("place").isNotNull()), depth + 1
        if tree.isEmpty():
            return reduce(DataFrame.unionAll, rejected)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id") -> DataFrame:
    """``(<key>, host, path, rule, verdict)`` for every row of ``pages(<key>, url)``.

    ``rule`` is null where the template tree decided. A url without a host is
    allowed. Repeated rows and null keys each get a row; other columns are
    ignored.
    """
    host, path = split_url("url")
    urls = pages.select(key, host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", first_fitting(rules)).withColumn("template", template("path"))
    blocked = F.count_if(F.col("found.verdict") == "block")
    examples = urls.groupBy("host", "template").agg(
        blocked.alias("blocked"),
        F.count("found.verdict").alias("labelled"),
        F.count_if(F.col("found").isNull()).alias("open"),
    )
    rejected = staged(rejected_templates(examples).withColumn("rejected", F.lit("block")), "rejected-templates")
    return urls.join(rejected, ["host", "template"], "left").select(
        key,
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", "rejected", F.lit("allow")).alias("verdict"),
    )
