"""Judge page urls: host and path rules first, boosted trees for the rest.

A rule names a host and the start of a path. It fits that host and all its
subdomains, and the longest fitting rule decides. Urls that no rule fits get
the verdict of gradient-boosted trees over lexical features (length, path
depth, digit share, character entropy, parameter count, host labels and
statistics of the host's last label), trained on urls that the rules decide.
Half of these urls, by a hash, only tell how often a suffix is blocked; the
trees learn from the other half, so no url's own verdict is among its features.

A NULL url, or one without ``://``, has an empty host and path; no rule fits
it and the trees judge its (zero) features. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.expr("CASE WHEN url LIKE '%://%' THEN substring(url, locate('://', url) + 3) ELSE '' END")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumns(
        {
            "host": F.translate(host, CAPITALS, SMALL),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def fitting_rule(rules: Sequence[Rule], value: str) -> Column:
    """``value`` ("name" or "verdict") of the longest rule that fits, else NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
            & F.col("path").startswith(r.path),
            getattr(r, value),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _lexical_features() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    divisor = F.greatest(length, F.lit(1))
    # Entropy from the count of each distinct character: the url's length less
    # its length without that character.
    entropy = F.expr(
        "aggregate(array_distinct(split(coalesce(url, ''), '')), 0D, (sum, c) -> sum - "
        "CASE WHEN c = '' THEN 0D ELSE "
        "(length(url) - length(replace(url, c, ''))) / length(url) * "
        "log2((length(url) - length(replace(url, c, ''))) / length(url)) END)"
    )
    return {
        "f_length": length.cast("double"),
        "f_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "f_digits": F.regexp_count(url, F.lit("[0-9]")) / divisor,
        "f_entropy": entropy,
        "f_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "f_labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
    }


def _counts_for_suffix() -> Column:
    """Whether a url's verdict goes into its suffix's statistics, not into training."""
    return F.pmod(F.xxhash64("url", F.lit("suffix")), F.lit(2)) == 0


def with_features(judged: DataFrame) -> DataFrame:
    """Add ``features`` to rows of ``url, host, path, by_rule``."""
    counted = F.when(_counts_for_suffix(), F.col("by_rule"))
    judged = judged.withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = judged.groupBy("suffix").agg(
        F.log1p(F.count("*").cast("double")).alias("f_suffix_pages"),
        ((F.count_if(counted == "block") + 1) / (F.count(counted) + 2)).alias("f_suffix_blocked"),
    )
    featured = judged.withColumns(_lexical_features()).join(suffixes, "suffix")
    features = [c for c in featured.columns if c.startswith("f_")]
    return VectorAssembler(inputCols=features, outputCol="features").transform(featured)


def training_rows(featured: DataFrame, max_rows: int) -> DataFrame:
    """``features, label`` of at most ``max_rows`` urls that a rule decides, chosen by a hash of the url."""
    labelled = featured.where(F.col("by_rule").isNotNull() & ~_counts_for_suffix())
    # Twice the rows wanted, by another hash, so that tasks don't each send that many.
    share = min(1.0, 2 * max_rows / max(labelled.select("url").count(), 1))
    drawn = F.pmod(F.xxhash64("url", F.lit("drawn")), F.lit(1 << 20)) <= int(share * (1 << 20))
    return (
        labelled.where(drawn)
        .select("features", (F.col("by_rule") == "block").cast("double").alias("label"), "url", "page_id")
        .orderBy(F.xxhash64("url"), "url", "page_id")
        .limit(max_rows)
        .select("features", "label")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_training_rows: int = 20_000,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every page.

    The suffix statistics cover all pages. The trees learn from at most
    ``max_training_rows`` urls. Where these hold one verdict only there is
    nothing to tell apart: that verdict, or "allow" if there are none, holds for
    every url that no rule fits.
    """
    judged = with_url_parts(pages.select("page_id", "url")).withColumns(
        {
            "rule": fitting_rule(rules, "name"),
            "by_rule": fitting_rule(rules, "verdict"),
        }
    )
    featured = with_features(judged)
    labelled = training_rows(featured, max_training_rows)
    seen = sorted(r.label for r in labelled.select("label").distinct().collect())
    if len(seen) == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(labelled)
        featured = model.transform(featured)
        learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        learned = F.lit("block" if seen == [1.0] else "allow")
    return featured.select("page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"))
