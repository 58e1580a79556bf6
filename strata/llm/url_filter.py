"""URL filter: a list of rules, and gradient-boosted trees for the URLs that no rule covers.

The rules label many URLs. Trees trained on these learn from the look of a URL alone: its
length, depth, share of digits, entropy, number of parameters, and how often URLs with its
host's suffix occur and are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import bounded_sample

# Each rule is a host and the beginning of a path, and what becomes of URLs that it fits.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
PER_VERDICT = 10_000
TREES = 12
DEPTH = 4

FEATURES = ["url_length", "host_length", "depth", "digits", "entropy", "parameters", "dots", "dashes",
            "suffix_common", "suffix_blocked"]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and begins ``path``."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = F.when(((F.col("host") == domain) | F.col("host").endswith("." + domain))
                      & F.col("path").startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that need nothing but the URL."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(
            total - (size - F.length(F.replace(url, c, F.lit("")))) / size
            * F.log2((size - F.length(F.replace(url, c, F.lit("")))) / size)))
    return urls.withColumns({
        "url_length": F.log1p(size), "host_length": F.length("host").cast("double"),
        "depth": (F.size(F.split("path", "/")) - 1).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(size, F.lit(1)),
        "entropy": entropy, "parameters": F.length(F.regexp_replace(url, "[^=]", "")).cast("double"),
        "dots": F.length(F.regexp_replace("host", "[^.]", "")).cast("double"),
        "dashes": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
        "suffix": F.substring_index("host", ".", -2)})


@dataclass
class UrlModel:
    """Trees, and per host suffix how common it is and how often its labelled URLs are blocked."""
    trees: object
    suffixes: DataFrame

    def blocked(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked``, the probability that a URL is one to block."""
        rows = _with_suffixes(_lexical(urls), self.suffixes)
        if self.trees is None:
            return rows.withColumn("blocked", F.lit(0.0))
        return (self.trees.transform(_assembled(rows))
                .withColumn("blocked", vector_to_array("probability")[1]))


def _with_suffixes(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    return rows.join(suffixes, "suffix", "left").fillna(
        {"suffix_common": 0.0, "suffix_blocked": 0.5})


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(rows)


def train(urls: DataFrame, per_verdict: int = PER_VERDICT) -> UrlModel:
    """Learn from ``urls`` with host, path and ``label`` (1 to block, 0 to allow, else null).

    Suffix statistics cover all URLs; the trees see about ``per_verdict`` URLs of each label.
    Without labels of both kinds every URL is scored 0.
    """
    rows = _lexical(urls)
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_common"),
        ((F.sum(F.coalesce("label", F.lit(0))) + 1.0) / (F.count("label") + 2)).alias("suffix_blocked"))
    labelled = rows.filter(F.col("label").isNotNull())
    known = bounded_sample(labelled.withColumn("key", F.xxhash64("url")), "key", "label", per_verdict)
    sample = _assembled(_with_suffixes(known, suffixes)).select("label", "features").repartition(4).cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return UrlModel(None, suffixes)
        trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7,
                              subsamplingRate=0.8).fit(sample)
    finally:
        sample.unpersist()
    return UrlModel(trees, suffixes)


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and blocked.

    The longest rule that fits decides; otherwise the trees do, which block a URL if that is
    likelier than not. Reads page_id and url only. A null URL or one without ``://`` has an
    empty host and path and fits no rule; repeated rows are judged each.
    """
    urls = pages.select("page_id", "url").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    urls = urls.withColumn("rule", matching_rule(rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    urls = urls.withColumn("ruled", verdicts[F.col("rule")])
    kinds = F.create_map(F.lit("allow"), F.lit(0), F.lit("block"), F.lit(1))
    labelled = urls.withColumn("label", kinds[F.col("ruled")])
    return train(labelled).blocked(urls).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked") > 0.5, "block").otherwise("allow")).alias("verdict"), "blocked")


def page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge(spark.read.parquet(f"{tables}/pages.parquet"))
