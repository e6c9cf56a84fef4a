"""Which pages to keep by their address: fixed rules first, then host reputation.

A host's share of bad pages is estimated from labelled pages by empirical Bayes:
each level (host, registered domain, suffix) is a beta-binomial whose prior is the
posterior mean of the level above, and whose prior strength is fitted to how much
the groups of that level really differ.  A host with few labelled pages therefore
counts as its domain does, one with many speaks for itself, and one without any is
judged by its domain, else by its suffix, else by all labelled pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordered import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Common suffixes of several labels under which anyone can register a name.
SUFFIXES = (
    "ac.jp", "ac.nz", "ac.uk", "ac.za", "co.id", "co.il", "co.in", "co.jp", "co.ke", "co.kr", "co.nz", "co.th",
    "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.pl",
    "com.sg", "com.tr", "com.tw", "com.ua", "edu.au", "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.in", "gov.uk",
    "ne.jp", "net.au", "net.br", "net.cn", "nhs.uk", "or.jp", "or.kr", "org.au", "org.br", "org.cn", "org.nz",
    "org.uk", "org.za", "sch.uk")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path-prefix``) that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted((r for r, _ in rules), key=lambda r: (len(r), r)):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _tail(host: Column, suffixes: Sequence[str], more: int) -> Column:
    """The host's suffix, with up to ``more`` labels before it."""
    last = lambda labels: F.substring_index(host, ".", -labels)
    found = last(1 + more)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        listed = [s for s in suffixes if s.count(".") + 1 == labels]
        found = F.when(last(labels).isin(listed), last(labels + more)).otherwise(found)
    return found


def _with_site(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Adds each host's registered ``domain`` and its ``suffix``."""
    host = F.col("host")
    return hosts.withColumn("domain", _tail(host, suffixes, 1)).withColumn("suffix", _tail(host, suffixes, 0))


def _shrunk(groups: DataFrame, prior: Column) -> tuple[DataFrame, float]:
    """Adds ``rate`` and ``variance``: the group's bad share, shrunk towards ``prior``.

    The strength is the beta prior's sample size, fitted by moments: large when the
    groups differ no more than chance lets them, small when they really differ.
    It is returned too.
    """
    share = F.col("bad") / F.col("n")
    spread = groups.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(share - prior, 2)).alias("between"),
        F.sum(prior * (1 - prior)).alias("chance"),
        F.sum(F.col("n") * prior * (1 - prior)).alias("most"))
    # E[between] = chance + (most - chance) / (strength + 1)
    fitted = (F.col("most") - F.col("chance")) / F.greatest(F.col("between") - F.col("chance"), F.lit(1e-9)) - 1
    strength = spread.select(F.greatest(F.lit(1.0), F.least(F.lit(1000.0), fitted)).alias("s")).first().s
    strength = 1000.0 if strength is None else strength
    rate = (F.col("bad") + strength * prior) / (F.col("n") + strength)
    return groups.withColumn("rate", rate).withColumn(
        "variance", F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1)), strength


def _unlabelled(groups: DataFrame, *strengths: float) -> DataFrame:
    """``variance`` becomes that of a host without labels, so many levels below its group."""
    for strength in strengths:
        own = (F.col("rate") * (1 - F.col("rate")) - F.col("variance")) / (strength + 1)
        groups = groups.withColumn("variance", F.col("variance") + own)
    return groups


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior of hosts' bad share from labelled pages (columns host, bad: boolean).

    Returns ``level, name, n, bad, rate, deviation``: a row per labelled ``host``, per
    ``domain`` and ``suffix`` of these, and one for ``all``.  ``rate`` and ``deviation``
    are the posterior mean and standard deviation of the named host's share; at the
    other levels, of any host there that has no labelled pages, so the deviation is
    large where hosts differ much.  Null hosts or outcomes are left out.

    A registered domain is one label and its suffix: one of ``suffixes`` (the longest that
    fits), else the host's last label.
    """
    hosts = materialize(_with_site(
        outcomes.where("host is not null and bad is not null").groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")), suffixes))
    add = (F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    rate = (F.col("bad") + 1) / (F.col("n") + 2)
    total = hosts.agg(*add).withColumn("rate", rate).withColumn("variance", rate * (1 - rate) / (F.col("n") + 3))
    above = F.col("above")
    suffixes, by_suffix = _shrunk(hosts.groupBy("suffix").agg(*add), F.lit(total.first().rate))
    domains, by_domain = _shrunk(hosts.groupBy("suffix", "domain").agg(*add).join(
        suffixes.select("suffix", F.col("rate").alias("above")), "suffix"), above)
    hosts, by_host = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("above")), "domain"), above)
    levels = {"host": (hosts, F.col("host")), "domain": (_unlabelled(domains, by_host), F.col("domain")),
              "suffix": (_unlabelled(suffixes, by_domain, by_host), F.col("suffix")),
              "all": (_unlabelled(total, by_suffix, by_domain, by_host), F.lit("all"))}
    rows = [groups.select(F.lit(level).alias("level"), name.alias("name"), "n", "bad", "rate",
                          F.sqrt("variance").alias("deviation")) for level, (groups, name) in levels.items()]
    return materialize(reduce(DataFrame.union, rows))


def url_verdicts(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]] = (),
                 page_id: str = "page_id", url: str = "url", limit: float = 0.35,
                 certainty: float = 1.0, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict, bad_rate``.

    ``rules`` are (rule, verdict) pairs; a rule like ``example.com/de/`` fits its host
    and all subdomains where the path starts with its own, and the longest wins.
    Other pages are blocked when the host's bad share exceeds ``limit`` even at the
    lower posterior bound, ``certainty`` standard deviations below the mean.  Hosts
    without labelled pages have the ``bad_rate`` and bound of their domain, else of
    their suffix, else of all; ``suffixes`` must be those of ``reputation``.  Null and malformed addresses (empty host and path)
    are allowed.
    """
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = reputation.select("level", "name", F.struct(
        F.col("rate").alias("bad_rate"), (F.col("rate") - certainty * F.col("deviation")).alias("bound")).alias("found"))
    at = lambda level: known.where(F.col("level") == level).select(F.col("name").alias(level), F.col("found").alias(f"by_{level}"))
    # Looked up once per host, however many pages it has.
    hosts = (_with_site(judged.where("host <> ''").select("host").distinct(), suffixes)
             .join(at("host"), "host", "left").join(at("domain"), "domain", "left").join(at("suffix"), "suffix", "left")
             .join(F.broadcast(at("all")), F.lit(True), "left")
             .select("host", F.coalesce("by_host", "by_domain", "by_suffix", "by_all").alias("found"))
             .select("host", "found.*"))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules:
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    own = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, own).alias("verdict"), "bad_rate")
