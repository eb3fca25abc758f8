"""Block or allow web addresses by host rules, and by boosted trees where no rule fits.

Rules name a host and a path, like ``example.net/en/``, and hold for the host and its subdomains where the address's
path starts with the rule's.  The longest fitting rule wins.  Gradient-boosted trees over lexical features learn from
the addresses that rules have judged (a bounded sample) and judge the others.  How often a host ending or directory was
blocked is counted over all judged addresses; while the trees learn, an address does not see the counts of its own fold,
so that they can't read its label back.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from funnelcake.llm.batches import stored
from funnelcake.session import ensure_checkpoint_dir

BLOCK, ALLOW = "block", "allow"
RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDS = 5
LEXICAL = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "longest_label", "hyphens"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty where it is NULL or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct of ``size``, ``rule`` and ``verdict``, or NULL; for short rule lists."""
    found = []
    for verdict, rule in rules:
        of_host, _, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith("/" + of_path)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in LEXICAL]))
def lexical_features(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
    """Length, depth, digit ratio, character entropy, parameter count and the shape of the host."""
    rows = []
    for url, host, path in zip(urls.fillna(""), hosts, paths):
        size, labels = max(len(url), 1), host.split(".")
        rows.append((len(url), path.count("/"), sum(c.isdigit() for c in url) / size,
                     -sum(n / size * math.log2(n / size) for n in Counter(url).values()),
                     url.count("&") + url.count("?"), len(labels), max(map(len, labels)), url.count("-")))
    return pd.DataFrame(rows, columns=LEXICAL, dtype=float)


def suffix_statistics(judged: DataFrame) -> dict[str, DataFrame]:
    """How many addresses of each host ending and first directory were judged and blocked, in all and per fold.

    The counts are stored as files.  Spark then knows their size and broadcasts them if they are small.
    """
    def counted(name: str) -> DataFrame:
        folds = judged.groupBy(name, "fold").agg(F.sum("label").alias("blocked"), F.count("*").alias("seen"))
        return stored(folds.groupBy(name).agg(
            F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen"),
            F.map_from_entries(F.collect_list(F.struct("fold", F.struct("blocked", "seen")))).alias("by_fold")), name)

    return {name: counted(name) for name in ("top_domain", "domain", "directory")}


def with_suffix_statistics(rows: DataFrame, counts: dict[str, DataFrame], own_fold: bool = True) -> DataFrame:
    """Add how often judged addresses of the same host ending and first directory were blocked.

    Without ``own_fold``, only addresses of other folds count.  Counts are smoothed towards one half, so an ending never
    seen has 0.5.
    """
    for name, seen in counts.items():
        own = F.try_element_at("by_fold", F.col("fold"))
        number = lambda c: F.coalesce(F.col(c), F.lit(0)) - (0 if own_fold else F.coalesce(own[c], F.lit(0)))
        rows = rows.join(seen, name, "left").withColumn(
            f"{name}_blocked", (number("blocked") + 1) / (number("seen") + 2)).drop("blocked", "seen", "by_fold")
    return rows


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               sample: int = 20_000, trees: int = 10) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (or NULL), ``verdict`` and ``blocked_score``.

    At most ``sample`` addresses judged by rules, drawn by a hash, train the trees.  Without any, all others are
    allowed.  NULL and odd addresses are judged like any other, by empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
            .withColumns({"host": host, "path": path})
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("lexical", lexical_features("url", "host", "path"))
            .select("page_id", "url", "host", "path", "fit.rule", "fit.verdict", "lexical.*",
                    F.element_at(F.split("host", r"\."), -1).alias("top_domain"),
                    F.substring_index("host", ".", -2).alias("domain"),
                    F.substring_index("path", "/", 2).alias("directory"),
                    F.pmod(F.xxhash64("url"), F.lit(FOLDS)).alias("fold"),
                    (F.col("fit.verdict") == BLOCK).cast("double").alias("label")))
    ensure_checkpoint_dir(pages.sparkSession)
    judged = rows.where("label IS NOT NULL")
    learned = judged.orderBy(F.xxhash64("url"), "page_id").limit(sample).checkpoint()
    if learned.isEmpty():
        return rows.select("page_id", "host", "path", "rule", F.lit(ALLOW).alias("verdict"),
                           F.lit(0.0).alias("blocked_score"))
    counts = suffix_statistics(judged)
    features = VectorAssembler(outputCol="features", inputCols=[
        *LEXICAL, "top_domain_blocked", "domain_blocked", "directory_blocked"])
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=5).fit(
        features.transform(with_suffix_statistics(learned, counts, own_fold=False)))
    scored = model.transform(features.transform(with_suffix_statistics(rows.drop("label"), counts)))
    return scored.withColumn("blocked_score", vector_to_array("probability")[1]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "blocked_score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page by the rule list, and by the trees where no rule fits."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), RULES)
