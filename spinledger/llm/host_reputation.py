"""Filtering URLs by rules and by the empirical-Bayes reputation of their hosts.

The rate of bad pages on a host is drawn from a beta distribution around that of its registered
domain, the domain's around that of its public suffix, and the suffix's around that of all pages.
How tightly each level follows the one above is estimated from the labelled pages. A host with few
labels thus inherits what is known of its neighbours, and one with many speaks for itself.

Pages are counted per host before anything is shuffled. Only built-in functions run.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from spinledger.llm import urls
from spinledger.llm.frames import checkpoint_and_clean_shuffle

# A prior is worth at least and at most this many labelled pages.
PRIOR_STRENGTHS = (1.0, 1000.0)

# However many pages a host or domain has, it speaks for at most this many at the level above.
MAX_VOTES = 50.0


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every page.

    The longest fitting rule decides. Without one, a page is blocked if ``bad_rate_low``, the lower
    bound in its host's ``reputation``, is above ``max_bad_rate``, and allowed otherwise. That bound
    and the ``bad_rate`` itself follow as columns.

    A null URL, or one without ``://``, has an empty host and path. A host that ``reputation`` does
    not list is allowed. Every row gets a result, also a repeated one or one without an id.
    """
    parts = pages.select(
        "page_id",
        urls.url_host("url").alias("host"),
        urls.url_path("url").alias("path"),
    )
    rated = parts.withColumn("site", urls.host_name("host")).join(
        reputation, "site", "left"
    )
    ruled = rated.withColumn(
        "ruling", urls.matching_rule(col("host"), col("path"), rules)
    )
    by_reputation = when(col("bad_rate_low") > max_bad_rate, urls.BLOCK).otherwise(
        urls.ALLOW
    )
    verdict = coalesce("ruling.verdict", by_reputation).alias("verdict")
    return ruled.select(
        *parts.columns, "ruling.rule", verdict, "bad_rate", "bad_rate_low"
    )


def host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """The posterior ``bad_rate`` of each ``site``, or host name, with ``domain`` and ``suffix``.

    ``pages`` has ``url`` and ``is_bad``, which is null where the outcome is not known; repeated
    rows all count. The rate is above ``bad_rate_low`` with the given one-sided ``confidence``, and
    likewise below ``bad_rate_high``. ``labelled`` and ``bad`` are the site's own counts. URLs
    without a host share the site ''. With no labels at all, every rate is one half.
    """
    suffix, domain = urls.suffix_and_domain(col("site"), public_suffixes)
    sites = checkpoint_and_clean_shuffle(
        pages.select(urls.host_name(urls.url_host("url")).alias("site"), "is_bad")
        .groupBy("site")
        .agg(F.count("is_bad").alias("labelled"), count_if("is_bad").alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix})
    )
    sums = [
        zeroifnull(F.sum(_capped_count(name))).alias(name)
        for name in ("labelled", "bad")
    ]
    domains = sites.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    labelled, bad = suffixes.agg(*sums).first()
    uniform_start = {"parent_bad": lit(bad + 1.0), "parent_weight": lit(labelled + 2.0)}

    level = _with_posterior(suffixes.withColumns(uniform_start))
    level = _with_posterior(_join_parents(level, domains, ["suffix"]))
    level = _with_posterior(_join_parents(level, sites, ["suffix", "domain"]))

    z = NormalDist().inv_cdf(confidence)
    return level.select(
        *sites.columns,
        (col("posterior_bad") / col("posterior_weight")).alias("bad_rate"),
        _posterior_quantile(-z).alias("bad_rate_low"),
        _posterior_quantile(z).alias("bad_rate_high"),
    )


def _capped_count(count: str) -> Column:
    """What a group's ``labelled`` or ``bad`` pages count for in its parent."""
    return col(count) * MAX_VOTES / (col("labelled") + MAX_VOTES)


def _join_parents(parents: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    known = [
        col(f"posterior_{name}").alias(f"parent_{name}") for name in ("bad", "weight")
    ]
    return groups.join(parents.select(*keys, *known), keys)


def _with_posterior(groups: DataFrame) -> DataFrame:
    """Add each group's beta posterior, as ``posterior_bad`` of ``posterior_weight`` pages.

    Its prior mean is the parent's posterior without the group's own pages, so that no page counts
    twice. The prior's strength matches the spread of the level's counts beyond binomial noise.
    """
    groups = checkpoint_and_clean_shuffle(groups)
    labelled = col("labelled").cast("double")
    bad = col("bad")
    mean = (col("parent_bad") - _capped_count("bad")) / (
        col("parent_weight") - _capped_count("labelled")
    )
    # Products of the deviations of two pages of one group, and what they would be if all agreed.
    products = (
        (bad - labelled * mean) ** 2
        - bad * (1 - mean) ** 2
        - (labelled - bad) * mean**2
    )
    agreeing = labelled * (labelled - 1) * mean * (1 - mean)
    weight = _capped_count("labelled") / labelled**2
    ratio = try_divide(F.sum(products * weight), F.sum(agreeing * weight))
    correlation = groups.filter(labelled > 1).agg(coalesce(ratio, lit(1.0))).first()[0]

    weakest, strongest = PRIOR_STRENGTHS
    strength = max(1 / max(correlation, 1 / (strongest + 1)) - 1, weakest)
    return groups.withColumns(
        {
            "posterior_bad": strength * mean + bad,
            "posterior_weight": strength + labelled,
        }
    )


def _posterior_quantile(z: float) -> Column:
    """The beta quantile at the normal score ``z``, by Wilson's approximation."""
    bad = col("posterior_bad")
    weight = col("posterior_weight")
    spread = sqrt(bad * (weight - bad) / weight + z * z / 4)
    return (bad + z * z / 2 + z * spread) / (weight + z * z)
