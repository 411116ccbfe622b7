"""Allow and block rules for URL prefixes, matched by a sorted sweep.

A rule names a host and a path prefix and holds for the host's subdomains too. Hosts are
compared by their reversed labels (``www.example.org`` -> ``org.example``), so that a rule becomes
one interval of sorted keys: from its path to its path followed by the largest character. Sorting
URLs together with the ends of these intervals and carrying the last end seen along finds the
innermost open rule of every URL in one pass, however the rules are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotaflow.llm.text import lower_ascii

ALLOW, BLOCK = "allow", "block"
LAST_CHARACTER = "\U0010ffff"

EXAMPLE_RULES_SQL = """
SELECT * FROM VALUES
    ('allow', 'org/'), ('block', 'example.org/es/'), ('block', 'example.org/en/1'),
    ('allow', 'com/fr/'), ('block', 'com/de/')
AS rules(verdict, rule)
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _site(host: Column, depth: int) -> Column:
    """The last ``depth`` labels of a host, reversed; null where it has fewer."""
    labels = F.reverse(F.split(host, "\\."))
    return F.when(F.size(labels) >= depth, F.array_join(F.slice(labels, 1, depth), "."))


def _intervals(rules: DataFrame) -> DataFrame:
    """Both ends of every rule's interval with the rule that holds from there on.

    ``open`` is null after an interval that lies in no other one.
    """
    parts = rules.where("rule is not null").select(
        "verdict", "rule", lower_ascii(F.regexp_extract("rule", "^[^/]*", 0)).alias("host"),
        F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1).alias("key"))
    # Of equal rules with different verdicts the block counts.
    parts = parts.groupBy("host", "key").agg(
        F.struct(F.length(F.concat("host", "key")).alias("length"), F.min("rule").alias("rule"),
                 F.max("verdict").alias("verdict")).alias("open"))
    shorter = F.explode_outer(F.when(F.length("key") > 0, F.transform(
        F.sequence(F.lit(0), F.length("key") - 1), lambda n: F.substring(F.col("key"), F.lit(1), n))))
    around = (parts.select("host", "key", shorter.alias("outer_key"))
              .join(parts.select("host", F.col("key").alias("outer_key"),
                                 F.col("open").alias("outer")), ["host", "outer_key"])
              .groupBy("host", "key").agg(F.max("outer").alias("outer")))
    ends = parts.join(around, ["host", "key"], "left").select(
        "host", F.concat("key", F.lit(LAST_CHARACTER)).alias("key"), F.col("outer").alias("open"))
    return parts.select("host", "key", "open").unionByName(ends)


def match_rules(pages: DataFrame, rules: DataFrame, url: str = "url",
                default: str = ALLOW, slices: int = 256) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns ``verdict`` (allow or block) and ``rule`` (host and path prefix, such
    as ``example.org/private/``). The longest rule that fits decides; where none fits, ``rule`` is
    null and ``default`` is the verdict. A null URL or one without ``://`` has an empty host and
    path. Columns of ``pages`` with the names of the added ones are replaced; an empty table of
    pages or of rules is fine.

    The rows of one site are dealt to ``slices`` sorted runs, each of which gets the site's
    intervals, so a site with a third of all pages does not meet in one task. Rows are sorted once
    for every number of labels that the rules' hosts have.
    """
    names = ["host", "path", "rule", "verdict"]
    intervals = _intervals(rules)
    labels = F.size(F.split("host", "\\."))
    depths = sorted(r[0] for r in intervals.select(labels).distinct().collect())
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                        url_host(pages[f"`{url}`"]).alias("host"),
                        url_path(pages[f"`{url}`"]).alias("path"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int"))
    best = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    rows = rows.withColumn("best", best)
    for depth in depths:
        urls = rows.withColumns({"site": _site(F.col("host"), depth), "key": F.col("path"),
                                 "is_url": F.lit(True)})
        ends = intervals.where(labels == depth).select(
            _site(F.col("host"), depth).alias("site"), "key", F.lit(False).alias("is_url"),
            F.struct("open").alias("end"),
            F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        sweep = (Window.partitionBy("site", "slice").orderBy("key", "is_url")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        swept = urls.unionByName(ends, allowMissingColumns=True).withColumn(
            "end", F.last("end", ignorenulls=True).over(sweep)).where("is_url")
        rows = swept.select("row", "host", "path", "slice",
                            F.greatest("best", "end.open").alias("best"))
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c.lower() not in names]
    return rows.select(*kept, "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the example rules on the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    matched = match_rules(pages, spark.sql(EXAMPLE_RULES_SQL))
    return matched.select("page_id", "host", "path", "rule", "verdict")
