"""Allow and block rules for URLs, matched by a range join over canonical keys.

A rule names a host and the beginning of a path. It fits the host, all its subdomains,
and every path with that beginning; of several fitting rules the longest decides. With
the labels of a host reversed, ``www.example.com`` becomes ``com.example.www.``, and
all subdomains of a host lie in one interval of the sorted keys. Intervals nest or are
apart, never overlap by halves, so a sweep through the sorted keys needs only a stack: the
innermost rule that has begun and not yet ended is the one that holds. The stack's top is
read off with window functions, as the latest rule begun at the current depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.llm.texts import free_names
from tickgrid.session import table

#: Tasks over which the hosts of one registered domain are spread; each gets the domain's rules.
SPREAD = 16

#: Host, beginning of the path, and what to do, for the pages report.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

URL_VERDICTS_SQL = """
WITH rules(host, path, action) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rests AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         substr(regexp_extract(rest, '^[^?#]*'), length(regexp_extract(rest, '^[^/?#]*')) + 1) AS path
  FROM rests)
SELECT page_id, p.host, p.path,
       (SELECT max_by(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path)) AS rule,
       coalesce((SELECT max_by(r.action, length(r.host || r.path)) FROM rules r
        WHERE ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path)), 'allow') AS verdict
FROM parts p
"""


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _domain(key: Column) -> Column:
    """The first two labels of a reversed host, such as ``com.example.``."""
    return F.concat(F.substring_index(key, ".", 2), F.lit("."))


def _innermost(hosts: DataFrame, rules: DataFrame, group: list[str]) -> DataFrame:
    """``hosts`` with the ``top`` of the stack of rules at each ``key``.

    Both have the ``group`` columns, within which the sweep runs, and ``key``; a rule also
    has ``rule``. A rule's interval goes from its key to the same key with ``/``, the
    character after ``.``, at its end. At equal keys rules begin before hosts are read.
    """
    begin = rules.select(*group, "key", F.lit(1).alias("turn"), "rule")
    end = rules.select(*group, F.expr("concat(substring(key, 1, length(key) - 1), '/')").alias("key"), F.lit(-1).alias("turn"), "rule")
    read = hosts.withColumns({"turn": F.lit(0), "rule": F.lit(None).cast(rules.schema["rule"].dataType)})
    order = [F.col("key"), F.when(F.col("turn") == 0, 2).otherwise(F.col("turn"))]
    run = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_depth = Window.partitionBy(*group, "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = read.unionByName(begin, allowMissingColumns=True).unionByName(end, allowMissingColumns=True)
    swept = swept.withColumn("depth", F.sum("turn").over(run))
    top = F.last(F.when(F.col("turn") == 1, F.col("rule")), ignorenulls=True).over(at_depth)
    return swept.withColumn("top", F.when(F.col("depth") > 0, top)).where("turn = 0").drop("turn", "rule", "depth")


def with_verdicts(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow", spread: int = SPREAD
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action``; it may be large. ``rule`` is the fitting
    rule's host and path, null if none fits, and then ``verdict`` is ``default``. The rule
    with the longest host and path together decides, of equally long ones that with the
    longer host. Null URLs, and those without ``://``, have an empty host and path. Rules
    with a null part are ignored; of rules with the same host and path, one that blocks wins.
    Input columns with the names of the added ones are replaced.
    """
    rules = rules.dropna(subset=["host", "path"]).groupBy("host", "path").agg(F.max("action").alias("action"))
    rules = rules.select(
        F.col("path").alias("start"), _reversed(F.col("host")).alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
            F.concat("host", "path").alias("rule"), "action",
        ).alias("rule"),
    )
    lengths = [r[0] for r in rules.select(F.length("start")).distinct().collect()]  # as many as there are lengths, not rules

    pages = pages.withColumns({"host": url_host(url_column), "path": url_path(url_column)}).drop("rule", "verdict")
    starts, found = free_names(pages, "starts", "found")
    lengths = F.array(*map(F.lit, sorted(lengths))) if lengths else F.array().cast("array<int>")
    cut = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    pages = pages.withColumn(starts, F.array_sort(cut))

    hosts = pages.select("host", F.col(starts).alias("starts")).distinct()
    asked = hosts.select("host", "starts", F.explode("starts").alias("start"), _reversed(F.col("host")).alias("key"))

    # Rules for a single label hold for many domains; they are swept over the distinct labels.
    narrow = F.expr("length(key) - length(replace(key, '.', '')) >= 2")
    label = F.concat(F.substring_index("key", ".", 1), F.lit("."))
    wide = _innermost(asked.select("start", label.alias("key")).distinct(), rules.where(~narrow), ["start"])
    wide = wide.select("start", F.col("key").alias("label"), F.col("top").alias("outer"))

    slices = rules.where(narrow).select(
        "start", _domain(F.col("key")).alias("domain"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("slice"), "key", "rule"
    )
    asked = asked.withColumns({"domain": _domain(F.col("key")), "slice": F.pmod(F.hash("host"), F.lit(spread))})
    inner = _innermost(asked, slices, ["start", "domain", "slice"]).withColumn("label", label)
    decided = (
        inner.join(wide, ["start", "label"], "left")
        .groupBy("host", "starts").agg(F.max(F.coalesce("top", "outer")).alias("found"))
        .select(F.col("host").alias("host_"), F.col("starts").alias("starts_"), F.col("found").alias("found_"))
    )
    names = dict(zip(decided.columns, free_names(pages, "asked_host", "asked_starts", found), strict=True))
    host_, starts_, found_ = names.values()
    decided = decided.withColumnsRenamed(names)
    return (
        pages.join(decided, (F.col("host") == F.col(host_)) & (F.col(starts) == F.col(starts_)), "left")
        .withColumns({"rule": F.col(f"{found_}.rule"), "verdict": F.coalesce(F.col(f"{found_}.action"), F.lit(default))})
        .drop(starts, host_, starts_, found_)
    )


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(a).alias("action")) for h, p, a in rules))
    return spark.range(1).select(F.inline(rows))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    judged = with_verdicts(table(spark, tables_dir, "pages").select("page_id", "url"), rule_table(spark, PAGE_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")
