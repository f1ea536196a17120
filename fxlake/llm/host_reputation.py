"""URL filtering based on allow/block rules and host reputation.

A single bad page is weak evidence about a host, while a mostly bad domain is a strong prior for its
unseen hosts. Each bad-page rate is therefore a beta-binomial estimate shrunk towards its parent in
the hierarchy: host, registered domain, suffix, whole crawl. Prior strength is fitted from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.quality import MIN_WORDS, SYMBOL_PATTERN
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.text import NON_WHITESPACE_PATTERN, lower_ascii, text_or_empty
from fxlake.operators.grouping import null_safe_join

LEVELS = ("crawl", "suffix", "domain", "site")
# Common multi-label public suffixes. Pass a complete list where accuracy matters.
MULTI_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
    ),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "blogspot.com",
        "github.io",
    ),
)
# Prior strength as a page pseudo-count: minimum, fallback when it cannot be estimated, and maximum.
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 200.0
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host and its subdomains when the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host_and_path() -> list[Column]:
    """Extract the host and path from ``url``. Both are empty if it is null or has no ``://``."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return [lower_ascii(host).alias("host"), path.alias("path")]


def _with_levels(hosts: DataFrame, multi_label_suffixes: Sequence[str]) -> DataFrame:
    """Add a column per level. ``site`` is the host without user info, port or trailing dot."""
    site = F.col("site")
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for n_labels in sorted({name.count(".") + 1 for name in multi_label_suffixes}):
        candidate_suffix = F.substring_index(site, ".", -n_labels)
        is_public_suffix = candidate_suffix.isin(list(multi_label_suffixes))
        suffix = F.when(is_public_suffix, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_public_suffix, F.substring_index(site, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)$")
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    return hosts.withColumn("site", hostname).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(domain),
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "crawl": F.lit(""),
        }
    )


def label_junk_pages(pages: DataFrame, max_symbols_per_word: float = 0.1) -> DataFrame:
    """Derive heuristic ``(url, bad)`` labels for an unlabelled crawl from the text in ``html``.

    A page is bad if it has too few words or too many symbols per word. Null HTML gets a null label.
    """
    visible_text = pages.select(
        "url", F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text")
    )
    counts = F.struct(
        F.regexp_count("text", F.lit(NON_WHITESPACE_PATTERN)).alias("words"),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    n_words = F.col("words")
    is_bad = (n_words < MIN_WORDS) | (F.col("symbols") > max_symbols_per_word * n_words)
    return visible_text.select("url", F.inline(F.array(counts))).select(
        "url", is_bad.alias("bad")
    )


def _estimate_prior_strength(children: DataFrame) -> float:
    """Estimate prior strength by the method of moments. Overdispersion among siblings lowers it."""
    n_pages = F.col("pages").cast("double")
    n_bad = F.col("bad_pages").cast("double")
    total = F.sum(n_pages)
    rate = F.sum(n_bad) / F.sum(n_pages)
    dof = F.count("*") - 1
    variance = rate * (1 - rate)
    parent_stats = children.groupBy("parent").agg(
        (F.sum(n_bad * n_bad / n_pages) - total * rate * rate - variance * dof).alias(
            "excess"
        ),
        (variance * (total - F.sum(n_pages * n_pages) / total - dof)).alias("possible"),
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("possible")).first()
    if max_excess is None or max_excess < 1e-9:
        return _DEFAULT_PRIOR
    strength = max_excess / excess - 1 if excess > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def fit_reputation(
    labels: DataFrame, multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> DataFrame:
    """Estimate a ``bad_rate`` for each ``level`` and ``name`` from ``(url, bad)`` rows.

    ``weight`` is the effective sample size in pages: of the posterior for a site, and of the prior
    for an unseen child at higher levels. Rows without a label or a host are ignored, and duplicate
    rows are each counted.
    """
    valid_labels = (
        labels.select(extract_host_and_path()[0], "bad")
        .filter(F.col("host") != "")
        .dropna()
    )
    host_counts = valid_labels.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad")
    )
    totals = F.sum("pages").alias("pages"), F.sum("bad").alias("bad_pages")
    n_pages = F.col("pages")
    n_bad = F.col("bad_pages")
    weight = F.col("weight")

    with CheckpointManager(labels.sparkSession) as checkpoints:
        sites = checkpoints.save(_with_levels(host_counts, multi_label_suffixes))
        posteriors = sites.groupBy(F.col("crawl").alias("name")).agg(*totals)
        posteriors = posteriors.withColumns(
            {"weight": n_pages + 2.0, "bad_rate": (n_bad + 1) / (n_pages + 2)}
        )
        level_tables = []
        for parent, level in zip(LEVELS, LEVELS[1:], strict=False):
            group_keys = F.col(level).alias("name"), F.col(parent).alias("parent")
            level_stats = sites.groupBy(*group_keys).agg(*totals)
            strength = _estimate_prior_strength(level_stats)
            prior_columns = {
                "level": F.lit(parent),
                "weight": F.least(weight, F.lit(strength)),
            }
            level_tables.append(posteriors.withColumns(prior_columns))
            priors = posteriors.select(F.col("name").alias("parent"), "bad_rate")
            smoothed_rate = (n_bad + strength * F.col("bad_rate")) / (
                n_pages + strength
            )
            level_stats = null_safe_join(level_stats, priors, ["parent"]).drop("parent")
            posteriors = checkpoints.save(
                level_stats.withColumns(
                    {"weight": n_pages + strength, "bad_rate": smoothed_rate}
                )
            )
        reputation = posteriors.withColumn("level", F.lit(LEVELS[-1]))
        for table in level_tables:
            reputation = reputation.unionByName(table)
        return keep(
            reputation.select(
                "level", "name", "pages", "bad_pages", "bad_rate", "weight"
            )
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule`` and ``verdict`` for each ``(page_id, url)`` row.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a
    page is blocked when ``bad_rate_bound``, the normal-approximation lower bound of its host's
    posterior, exceeds ``max_bad_rate``. Unseen hosts and null or malformed URLs fall back to the
    nearest known level. Without any reputation data, pages are allowed by default.
    Duplicate rows are preserved.
    """
    urls = pages.select("page_id", *extract_host_and_path())
    hosts = _with_levels(urls.select("host").distinct(), multi_label_suffixes)
    estimates = reputation.select(
        "level", "name", F.struct("bad_rate", "weight").alias("belief")
    )
    estimate = estimates.filter(F.col("level") == LEVELS[0]).select("belief").scalar()
    for level in LEVELS[1:]:
        level_estimates = (
            estimates.filter(F.col("level") == level)
            .drop("level")
            .toDF(level, f"of_{level}")
        )
        hosts = null_safe_join(hosts, level_estimates, [level])
        estimate = F.coalesce(f"of_{level}", estimate)
    hosts = hosts.withColumn("belief", estimate)
    estimate = F.col("belief")
    stddev = F.sqrt(estimate.bad_rate * (1 - estimate.bad_rate) / (estimate.weight + 1))
    lower_bound = F.greatest(
        estimate.bad_rate - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0)
    )
    hosts = hosts.select(
        "host", estimate.bad_rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )

    host, path = F.col("host"), F.col("path")
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    for rule in sorted(reversed(rules), key=lambda rule: len(str(rule))):
        rule_name = F.when(rule.fits(host, path), str(rule)).otherwise(rule_name)
        verdict = F.when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    verdict_columns = (
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )
    return null_safe_join(urls, hosts, ["host"]).select(
        "page_id", host, path, *verdict_columns
    )
