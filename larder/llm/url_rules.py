"""URL filtering against a table of host and path rules.

A URL is expanded into everything a rule could say about it: each suffix of its
host combined with each leading part of its path. The expressions are joined
with the rules on a short prefix of their digest, the full digests confirm the
match, and of all rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.work import read_table, saved

# Verdict for URLs that no rule fits.
DEFAULT_VERDICT = "allow"
# Hex digits of the digest that the join compares: 32 bits.
PREFIX_DIGITS = 8

# The rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without `://`."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    plain = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    slash = F.locate("/", plain)
    host = F.when(slash > 0, F.substr(plain, F.lit(1), slash - 1)).otherwise(plain)
    path = F.when(slash > 0, F.substr(plain, slash)).otherwise("")
    return lower_ascii(host), path


def _heads(text: Column, mark: str, most: Column) -> Column:
    """The leading parts of text that end with one of its first `most` marks."""
    pieces = F.split(text, F.lit(mark), most + 1)
    count = F.size(pieces) - 1
    return F.transform(
        F.filter(F.sequence(F.lit(0), most), lambda k: (k > 0) & (k <= count)),
        lambda k: F.concat(F.array_join(F.slice(pieces, F.lit(1), k), mark), F.lit(mark)),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """pages with host, path, rule and verdict.

    pages has a column url. rules has host, path and verdict. A rule fits its host
    and all subdomains if the URL's path starts with the rule's path, which must
    end with `/`. The longest rule (host and path) decides; of equally long ones,
    block before allow. `rule` is null where none fits and `default` is the
    verdict. Every row of pages is kept, repeated ones too; columns of these names
    are replaced. A rule with a null or a path without a final `/` fits nothing.
    """
    host, path = url_parts("url")
    digest = lambda h, p: F.sha2(F.concat(h, p), 256)
    usable = rules.where("host IS NOT NULL AND verdict IS NOT NULL AND endswith(path, '/')")
    listed = saved(
        usable.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").select(
            digest(F.col("host"), F.col("path")).alias("full"), F.concat("host", "path").alias("rule"), "verdict",
            (F.size(F.split("host", r"\."))).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("folders"),
        ).withColumn("short", F.substring("full", 1, PREFIX_DIGITS)),
        "rules",
    )
    # No URL needs more expressions than the deepest rule has parts.
    deepest = listed.agg(F.coalesce(F.max("labels"), F.lit(1)).alias("labels"), F.coalesce(F.max("folders"), F.lit(1)).alias("folders")).first()
    suffixes = F.array_distinct(F.array(*(F.substring_index(host, ".", -k) for k in range(1, deepest["labels"] + 1))))
    # Pages with one URL are judged once.
    urls = pages.select("url").where("url IS NOT NULL").distinct()
    expressions = urls.select(
        "url", F.explode(suffixes).alias("host"), _heads(path, "/", F.lit(deepest["folders"])).alias("paths")
    ).select("url", F.explode(F.transform("paths", lambda p: digest(F.col("host"), p))).alias("expression"))
    fitting = (
        expressions.join(listed, F.substring("expression", 1, PREFIX_DIGITS) == F.col("short"))
        .where("expression = full")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("block"), "rule", "verdict")).alias("best"))
    )
    judged = saved(fitting.select(F.col("url").alias("_url"), "best.rule", "best.verdict"), "verdicts")
    columns = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.select(*columns).join(judged, F.col("url") == F.col("_url"), "left").select(
        *columns, host.alias("host"), path.alias("path"), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under the page rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
