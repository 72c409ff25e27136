"""URL filtering by explicit rules, falling back to empirical-Bayes host reputation when no rule matches.

A host with two bad pages out of two is weak evidence, and most hosts have no labelled pages at all. The bad-page
rate is therefore shrunk using hierarchical beta-binomial priors: a host towards its registered domain, the domain
towards its public suffix, and the suffix towards the corpus. Prior strengths are estimated from the data.
"""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal, is_in
from churnkeel.llm.frames import (
    attach,
    nest_columns,
    unnest_columns,
    checkpoint_to_storage,
)
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.joins import Lookup

# Common multi-label public suffixes. Pass a full list for production crawls.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
# Minimum and maximum prior strength, as an equivalent number of labelled pages.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)

_HOST_LEVELS = ("site", "domain", "suffix")
_URL_PATTERN = literal(r"://([^/?#]*)([^?#]*)")
URL_HOST = f"translate(regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
URL_PATH = f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 2)"
# Strip the userinfo, port and trailing dot so that variants of a host share one reputation.
_SITE = f"regexp_replace(host, {literal(r'^.*@|[.]?(:[0-9]*)?$')}, '')"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked. The boolean ``bad`` column is the label, null for unlabelled pages.

    Adds ``host``, ``path``, the longest matching ``rule`` (the first listed on a tie), the ``verdict``, and the
    host's posterior ``bad_rate`` with its lower bound ``bad_rate_bound``. If no rule matches, a page is blocked when
    that bound exceeds ``max_bad_rate``. A null URL, or one without ``://``, gets an empty host and path, and
    the empty host is scored like any other. If there are no labels, only rules can block a page.
    Duplicate rows all count as evidence and get the same verdict.
    """
    parsed = with_columns(
        nest_columns(pages, "bad", host=URL_HOST, path=URL_PATH), site=_SITE
    )
    scored = Lookup.stored(
        _compute_site_reputation(parsed, confidence, suffixes)
    ).attach(parsed, ["site"])
    cases = [
        f"WHEN endswith(concat('.', host), {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN {literal([rule.host + rule.path, rule.verdict])}"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return unnest_columns(
        with_columns(
            scored,
            fitting=(
                f"CASE {' '.join(cases)} END"
                if cases
                else "CAST(NULL AS array<string>)"
            ),
        ),
        "host",
        "path",
        rule="fitting[0]",
        verdict=f"coalesce(fitting[1], IF(bad_rate_bound > {max_bad_rate}D, 'block', 'allow'))",
        bad_rate="bad_rate",
        bad_rate_bound="bad_rate_bound",
    )


def _compute_site_reputation(
    pages: DataFrame, confidence: float, suffixes: Sequence[str]
) -> DataFrame:
    """Compute the beta posterior mean and one-sided Wilson lower bound of the bad-page rate per ``site``."""
    counts = _with_domain_and_suffix(
        aggregate(pages, ["site"], n="double(count(bad))", bad="double(count_if(bad))"),
        suffixes,
    )
    strengths, level_dfs = {}, []
    # Bottom-up pass. A child's pages are correlated, so its effective sample size is capped near the prior strength.
    for i, level in enumerate(_HOST_LEVELS):
        counts = checkpoint_to_storage(counts)
        parent_cols = _HOST_LEVELS[i + 1 :]
        strength = strengths[level] = literal(
            _estimate_prior_strength(counts, parent_cols)
        )
        weight = f"({strength} + 1) / ({strength} + greatest(n, 1))"
        level_dfs.append(
            project(
                counts,
                level,
                *parent_cols,
                **{f"of_{level}": f"struct(n, bad, {weight} AS weight)"},
            )
        )
        counts = aggregate(
            counts, parent_cols, n=f"sum(n * {weight})", bad=f"sum(bad * {weight})"
        )
    global_rate = (
        project(counts, rate="(coalesce(bad, 0) + 1) / (coalesce(n, 0) + 2)")
        .first()
        .rate
    )
    sites = attach(
        attach(level_dfs[0], level_dfs[1], _HOST_LEVELS[1:]),
        level_dfs[2],
        _HOST_LEVELS[2:],
    )
    sites = with_columns(sites, rate=literal(global_rate), variance="0D")

    # Top-down pass. Exclude each child's own pages from its parent's estimate, and propagate the parent's variance.
    for level, child in (("suffix", "domain"), ("domain", "site"), ("site", None)):
        n, bad = (
            f"(of_{level}.{x} - {f'of_{child}.{x} * of_{child}.weight' if child else 0})"
            for x in ("n", "bad")
        )
        total = f"({n} + {strengths[level]})"
        sites = with_columns(
            sites, rate=f"({bad} + {strengths[level]} * rate) / {total}"
        )
        inherited_variance = f"pow({strengths[level]} / {total}, 2) * variance"
        sites = with_columns(
            sites,
            variance=f"(rate * (1 - rate) + {total} * {inherited_variance}) / ({total} + 1)",
        )
    sites = with_columns(
        sites,
        slack=f"{NormalDist().inv_cdf(confidence) ** 2}D * variance / (rate * (1 - rate))",
    )
    lower_bound = "(rate + slack / 2 - sqrt(slack * rate * (1 - rate) + slack * slack / 4)) / (1 + slack)"
    return project(sites, "site", bad_rate="rate", bad_rate_bound=lower_bound)


def _with_domain_and_suffix(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix``. An IP address is its own domain and has no suffix."""
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes} | {1})
    length_exprs = (
        f"IF({is_in(f"substring_index(site, '.', -{n})", suffixes)}, {n}, 1)"
        for n in lengths
    )
    suffix_length = f"greatest(1, {', '.join(length_exprs)})"
    is_ip = f"site RLIKE {literal(r'^([0-9.]+|\[.*\])$')}"
    return with_columns(
        sites,
        domain=f"IF({is_ip}, site, substring_index(site, '.', -{suffix_length} - 1))",
        suffix=f"IF({is_ip}, '', substring_index(site, '.', -{suffix_length}))",
    )


def _estimate_prior_strength(counts: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the strength of the parent prior, as an equivalent number of pages, by the method of moments.

    For a beta distribution, this is the within-group variance of outcomes divided by the variance of the true rates
    between sibling groups. The latter is the variance of their observed rates minus sampling noise.
    """
    rates = with_columns(
        counts.filter("n >= 2"), rate="bad / n", within="bad * (1 - bad / n) / (n - 1)"
    )
    variances = aggregate(
        rates,
        parent_cols,
        degrees="count(*) - 1",
        within="avg(within)",
        between="var_samp(rate) - avg(within / n)",
    )
    within, between = aggregate(
        variances, [], within="sum(degrees * within)", between="sum(degrees * between)"
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if between is None:
        return min_strength
    return (
        max_strength
        if between <= 0
        else min(max(round(within / between, 6), min_strength), max_strength)
    )
