"""URL filter: explicit site rules, and a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small labelled table of URLs, for instance those that the
rules decide. Everything runs as DataFrame functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.frames import bounded_sample, pack, unpack
from cardwise.sources.storage import fresh_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAMS = (3, 4, 5)
FEATURES = 1 << 16
TRAINING_URLS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without "://"."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule "host/path" that fits: its host or a subdomain, and a path that starts like it."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # later ones win
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        best = F.when(fits, F.lit(rule)).otherwise(best)
    return best


def _ngrams(text: Column, mark: str, n: int) -> Column:
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n)))),
                      F.array().cast("array<string>"))


def _vectors(df: DataFrame) -> DataFrame:
    """Add features: hashed n-grams of host and path, marked by which of the two they come from."""
    grams = [_ngrams(F.concat(F.lit("^"), F.col(part), F.lit("$")), part[0], n) for part in ("host", "path") for n in NGRAMS]
    hashing = HashingTF(inputCol="_ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(df.withColumn("_ngrams", F.concat(*grams))).drop("_ngrams")


def fit_urls(labelled: DataFrame, penalty: float = 1e-3) -> LogisticRegressionModel | float:
    """Fit on a small table of url and block (0/1); a constant if it has one class only."""
    host, path = host_and_path(F.col("url"))
    rows = _vectors(labelled.filter(F.col("block").isNotNull())
                    .select(host.alias("host"), path.alias("path"), F.col("block").cast("double").alias("label")))
    rows = rows.persist()
    seen = rows.agg(F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no")).first()
    if not seen["yes"] or not seen["no"]:
        return 1.0 if seen["yes"] else 0.0
    model = LogisticRegression(regParam=penalty, maxIter=50, standardization=False).fit(rows)
    rows.unpersist()
    # a model that was just fitted holds on to its session, which cannot always travel to the
    # tasks (not after a DataFrame was observed); one read from storage does not
    path = fresh_path(labelled.sparkSession, "url-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def rule_labels(pages: DataFrame, rules: dict[str, str], key: str = "page_id", n: int = TRAINING_URLS) -> DataFrame:
    """A labelled URL table of about n rows from the URLs that the rules decide."""
    rule = matching_rule(*host_and_path(F.col("url")), rules)
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    decided = pages.select(F.col(key), "url", rule.alias("rule")).filter(F.col("rule").isNotNull())
    return bounded_sample(decided, key, n).select("url", F.col("rule").isin(blocked).cast("int").alias("block"))


def filter_urls(pages: DataFrame, rules: dict[str, str], model: LogisticRegressionModel | float) -> DataFrame:
    """All rows and columns of pages with host, path, rule, p_block and verdict.

    The verdict is that of the longest rule that fits, else "block" where the
    model gives at least one half. Null URLs and those without "://" have an
    empty host and path and are judged by the model like any other.
    """
    host, path = host_and_path(F.col("url"))
    rows = pack(pages, host=host, path=path)
    if isinstance(model, float):
        scored = rows.withColumn("p_block", F.lit(model))
    else:
        scored = model.transform(_vectors(rows)).withColumn("p_block", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[rule] if rules else F.lit(None)
    verdict = F.coalesce(ruled, F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
    return unpack(scored, pages.columns, host=F.col("host"), path=F.col("path"), rule=rule,
                  p_block=F.col("p_block"), verdict=verdict)
