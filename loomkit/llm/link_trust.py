"""URL filter: explicit rules first, then trust that spreads over links between hosts.

Hosts whose pages the rules allow pass trust along their links; hosts whose pages
the rules block pass distrust back to the hosts that link to them.  Both are
personalised PageRank scores, computed by a few rounds of joins on host edges.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import work_dir
from loomkit.sources.tables import read_table

#: Host names in links or in text, two labels at least; a full stop behind the last label is not part of the name.
HOST_NAME = r"(?<![A-Za-z0-9.@-])[A-Za-z0-9][A-Za-z0-9-]*+(?:\.[A-Za-z0-9][A-Za-z0-9-]*+)*+(?<=\.[A-Za-z]{2,63})(?![A-Za-z0-9-])"
#: Domains of two labels under which anyone can register a name; hosts below them have no owner in common.
SHARED_SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "uk": "ac co gov ltd me net org plc sch", "au": "com edu gov id net org", "nz": "ac co geek govt net org school",
    "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or re", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "in": "ac co edu firm gen gov ind net org", "za": "ac co gov net org web", "il": "ac co gov net org",
    "tr": "com edu gov net org", "mx": "com edu gob net org", "ar": "com edu gob net org", "tw": "com edu gov idv net org",
    "hk": "com edu gov idv net org", "sg": "com edu gov net org", "my": "com edu gov net org", "id": "ac co go or web",
    "th": "ac co go in or", "ua": "com edu gov net org", "pl": "com edu gov net org",
}.items() for kind in kinds.split()) + ("github.io", "gitlab.io", "blogspot.com", "wordpress.com", "tumblr.com",
                                        "herokuapp.com", "netlify.app", "vercel.app", "pages.dev", "web.app")


class Rule(NamedTuple):
    """A host (with its subdomains) and the start of a path, as in ``example.org/en/``."""

    prefix: str
    verdict: str


RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
         Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or a url without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        name, _, start = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, n): how many pages of ``src`` name the host ``dst``; own names and parents excepted.

    ``pages`` has ``host`` and ``html``.  A host is also tied both ways to the
    domain above it, since one owner runs both; top-level domains and
    ``SHARED_SUFFIXES`` have no such owner.
    """
    named = F.explode(F.array_distinct(F.regexp_extract_all(_lower(F.col("html")), F.lit(HOST_NAME), F.lit(0))))
    links = pages.select(F.col("host").alias("src"), named.alias("dst")).where("src != '' and src != dst")
    links = _stored(links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "links")  # texts are searched once
    hosts = pages.select("host").distinct().unionByName(links.select(F.col("dst").alias("host"))).distinct()
    above = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+\.[^.]*[^.0-9:][^.]*)$", 1).alias("dst"))
    above = above.where((F.col("dst") != "") & ~F.col("dst").isin(*SHARED_SUFFIXES))
    tied = above.unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.unionByName(tied.withColumn("n", F.lit(1).cast("long"))).groupBy("src", "dst").agg(F.sum("n").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = 8, damping: float = 0.85) -> DataFrame:
    """(host, score): personalised PageRank from ``seeds`` (host, weight) along (src, dst, n).

    Scores add up to 1: what a host without outgoing links would lose goes back to the seeds.
    """
    total = seeds.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0] or 1.0
    start = _stored(seeds.select("host", (F.col("weight") / total).alias("score")), "seeds")
    out = edges.groupBy("src").agg(F.sum("n").alias("total"))
    shares = _stored(edges.join(out, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")), "shares")
    scores = start
    for _ in range(rounds):
        moved = scores.join(shares, F.col("host") == F.col("src")).groupBy(F.col("dst").alias("host")).agg(
            F.sum(F.col("score") * F.col("share") * damping).alias("score"))
        moved = _stored(moved, "scores")
        passed = moved.agg(F.sum("score")).first()[0] or 0.0
        back = start.select("host", (F.col("score") * (1 - passed)).alias("score"))
        scores = moved.unionByName(back).groupBy("host").agg(F.sum("score").alias("score"))
    return scores


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, page_id: str = "page_id", url: str = "url",
               html: str = "html", balance: float = 0.5) -> DataFrame:
    """Allow or block for every row of ``pages``.

    Returns ``id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  Without a rule, a host is blocked if distrust makes up more
    than ``balance`` of its trust and distrust together; hosts that neither
    reaches are allowed.  A null url has no host and is allowed.
    """
    host, path = url_parts(pages[url])
    parts = pages.select(pages[page_id].alias("id"), host.alias("host"), path.alias("path"), pages[html].alias("html"))
    judged = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    edges = _stored(host_edges(parts), "edges")
    seeds = judged.where("fit is not null").groupBy("host", "fit.verdict").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    seeds = _stored(seeds, "judged")
    trust = spread(edges, seeds.where("verdict = 'allow'").drop("verdict"))
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread(reverse, seeds.where("verdict = 'block'").drop("verdict"))
    both = trust.select("host", "score", F.lit(0.0).alias("bad")).unionByName(
        distrust.select("host", F.lit(0.0).alias("score"), F.col("score").alias("bad")))
    blocked = _stored(both.groupBy("host").agg(F.sum("score").alias("good"), F.sum("bad").alias("bad"))
                      .where(F.col("bad") > balance * (F.col("good") + F.col("bad"))).select("host", F.lit(True).alias("blocked")),
                      "blocked")
    verdict = F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.drop("html").join(blocked, "host", "left").select(
        "id", "host", "path", F.col("fit.prefix").alias("rule"), verdict.alias("verdict"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url judged by the rules and by link trust."""
    return judge_urls(read_table(spark, base_dir, "pages")).withColumnRenamed("id", "page_id")
