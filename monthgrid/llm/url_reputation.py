"""Filtering pages by rules and by the reputation of their hosts."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import settled

#: Verdict, host and path.  A rule holds for its host and all subdomains.
Rule = tuple[str, str, str]

#: Suffixes of two labels under which sites are registered: these before any country's code, and some countries' own.
SHARED = r"(?:ac|co|com|edu|go|gob|gouv|gov|govt|mil|net|or|org)\.[a-z]{2}"
OWN = r"(?:ltd|me|nhs|plc|sch)\.uk|(?:ad|ne)\.jp|(?:asn|id)\.au|(?:geek|gen|school)\.nz|(?:ne|pe|re)\.kr|(?:art|blog|eco|nom)\.br|(?:firm|gen|ind|nic|res)\.in|idv\.tw|in\.th|(?:gen|web)\.tr|(?:my|sch|web)\.id|(?:law|web)\.za"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in small ASCII letters, and the path; both empty without ``://``."""
    parts = r"^(?s).*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), parts, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(F.coalesce(url, F.lit("")), parts, 2)


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain, and the suffix under which it is registered, such as ``com`` or ``co.uk``.

    A port doesn't count.  A numeric address is a domain of its own; all of them share a suffix.
    """
    name = F.regexp_replace(host, r"\.?(?::\d*)?$", "")
    numeric = name.rlike(r"^\d+(?:\.\d+){3}$")
    two = rf"[^.]+\.({SHARED}|{OWN})$"
    domain = F.when(numeric, name).when(name.rlike(two), F.regexp_extract(name, two, 0)).otherwise(F.regexp_extract(name, r"[^.]*(?:\.[^.]*)?$", 0))
    suffix = F.when(numeric, "0.0.0.0").when(name.rlike(two), F.regexp_extract(name, two, 1)).otherwise(F.substring_index(name, ".", -1))
    return domain, suffix


#: A group's prior counts for at least and at most so many pages.
STRENGTHS = (1.0, 1000.0)


def reputation(outcomes: DataFrame, z: float = 1.645, strengths: tuple[float, float] = STRENGTHS) -> DataFrame:
    """Estimate each host's share of good pages, with its lower bound.

    ``outcomes`` has a row for each judged page: ``host`` and ``good`` (boolean).
    Shares are shrunk from host to registered domain to suffix (see
    ``domain_and_suffix``) to all pages: each level's share is the prior mean of
    the one below, and how strongly it holds follows from how much the shares
    below differ beyond chance, within ``strengths``.

    Returns ``host``, ``domain``, ``suffix``, and for each of them ``<level>_mean`` and
    ``<level>_bound``: the mean of the beta posterior less ``z`` standard deviations;
    and ``all_bound``, the same for all pages.
    """
    hosts = outcomes.where("good is not null").groupBy("host").agg(F.count("*").alias("n"), F.count_if("good").alias("k"))
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = settled(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    domains = _together(hosts, "suffix", "domain")
    suffixes = _together(domains, "suffix")
    n, k = _together(suffixes).first()
    share = (k + 1) / (n + 2) if n else 0.5
    overall, bound = F.lit(share), F.lit(share - z * math.sqrt(share * (1 - share) / ((n or 0) + 3)))
    found = _posterior(suffixes, "suffix", overall, z, strengths)
    found = _posterior(domains.join(found, "suffix"), "domain", F.col("suffix_mean"), z, strengths)
    return _posterior(hosts.join(found.drop("suffix"), "domain"), "host", F.col("domain_mean"), z, strengths).withColumn("all_bound", bound)


def _together(groups: DataFrame, *by: str) -> DataFrame:
    """Pages, and good ones by the groups' mean share: one group with very many pages doesn't speak for all others."""
    n, k = F.col("n"), F.col("k")
    return groups.groupBy(*by).agg(F.sum(n).alias("n"), (F.sum(n) * F.sum(k / (n + 1)) / F.sum(n / (n + 1))).alias("k"))


def _posterior(groups: DataFrame, level: str, prior: Column, z: float, strengths: tuple[float, float]) -> DataFrame:
    """Add mean, bound and the strength of the prior for the groups of one level."""
    # Method of moments: the spread of shares around their priors, less what chance explains.
    error = F.col("k") / F.col("n") - prior
    chance = prior * (1 - prior)
    spread, expected, weight = groups.agg(F.sum(F.col("n") * error * error), F.sum(chance), F.sum(F.col("n") * chance)).first()
    between = max((spread or 0) - (expected or 0), 0) / weight if weight else 0
    least, most = strengths
    strength = F.lit(float(min(max(1 / between - 1, least), most)) if between else float(most))
    mean = (F.col("k") + strength * prior) / (F.col("n") + strength)
    bound = mean - z * F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return groups.withColumns({f"{level}_mean": mean, f"{level}_bound": bound, f"{level}_strength": strength}).drop("n", "k")


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), least: float = 0.5) -> DataFrame:
    """Allow or block each page of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides: the host is the rule's or a subdomain,
    and the path starts with the rule's.  Other pages are allowed if the lower
    bound of their host's share of good pages (see ``reputation``) is ``least`` or
    more.  A host without judged pages takes the bound of its domain, or else of its
    suffix, or else of all pages.  If no page is judged, all are allowed.

    Returns for each row ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``bound``.  A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = reputation(outcomes)
    domains = known.groupBy("domain").agg(F.first("domain_bound").alias("domain_bound"))
    suffixes = known.groupBy("suffix").agg(F.first("suffix_bound").alias("suffix_bound"))
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = urls.select("host").distinct().withColumns({"domain": domain, "suffix": suffix})
    hosts = hosts.join(known.select("host", "host_bound"), "host", "left").join(domains, "domain", "left")
    every = known.select("all_bound").first()  # the same in all rows
    bounds = ["host_bound", "domain_bound", "suffix_bound", F.lit(every.all_bound if every else None).cast("double")]
    hosts = hosts.join(suffixes, "suffix", "left").select("host", F.coalesce(*bounds).alias("bound"))

    rule, verdict = F.lit(None).cast("string"), F.when(F.coalesce("bound", F.lit(1.0)) >= least, "allow").otherwise("block")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):  # the longest is asked first
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return urls.join(hosts, "host", "left").select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "bound")
