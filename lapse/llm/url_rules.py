"""URL rules as a sort-merge range join.

A host read from its last label to its first makes a key in which a host and all its
subdomains lie in one interval; the same holds for a path and everything below it.
Sorted keys are swept together with the sorted rules, and a stack holds the nested
intervals that are open, so each row sees just the rules that fit it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_PER_PASS = 500_000
"""So many rules at most are sent to the executors at a time; more rules take more passes."""
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    """``www.example.org`` as ``org.example.www.``"""
    return ".".join(reversed(host.split("."))) + "."


def sweep(keys: Iterable[str], prefixes: list[str]) -> Iterator[list[str]]:
    """For each of the sorted keys the sorted prefixes that it starts with, shortest first."""
    stack: list[str] = []
    at = 0
    for key in keys:
        while stack and not key.startswith(stack[-1]):
            stack.pop()
        while at < len(prefixes) and prefixes[at] <= key:
            if key.startswith(prefixes[at]):
                stack.append(prefixes[at])
            at += 1
        yield stack


def match(hosts: pd.Series, paths: pd.Series, rules: dict[str, dict[str, str]]) -> pd.DataFrame:
    """The host, path and verdict of the rule that decides each row; null where none fits.

    ``rules`` gives verdicts by host key and path. The longest host wins, then the longest path.
    """
    keys, paths = hosts.map({h: host_key(h) for h in hosts.unique()}).tolist(), paths.tolist()
    order = sorted(range(len(keys)), key=lambda i: (keys[i], paths[i]))
    found: list[tuple] = [(None, None, None)] * len(keys)
    runs = [(key, list(run)) for key, run in groupby(order, key=keys.__getitem__)]
    below: dict[tuple[str, ...], tuple[dict[str, str], list[str]]] = {}
    for (_, run), fitting in zip(runs, sweep((key for key, _ in runs), sorted(rules)), strict=True):
        if not fitting:
            continue
        if (open_hosts := tuple(fitting)) not in below:
            best = {path: host for host in open_hosts for path in rules[host]}  # a longer host replaces a shorter one
            below[open_hosts] = best, sorted(best)
        best, prefixes = below[open_hosts]
        for i, open_paths in zip(run, sweep((paths[i] for i in run), prefixes), strict=True):
            if open_paths:
                path = max(open_paths, key=lambda p: (len(best[p]), len(p)))
                found[i] = (".".join(reversed(best[path][:-1].split("."))), path, rules[best[path]][path])
    return pd.DataFrame(found, columns=["host", "path", "verdict"], dtype=object)


def _decider(rules: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf("host string, path string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return match(hosts, paths, rules.value)

    return decide


def apply_rules(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page, in place of columns of these names.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the
    page's path starts with the rule's; of those that fit, the one with the longest host,
    then path, decides, and of equal rules the least verdict. ``rule`` is its host and path,
    null if none fits, and the verdict then is ``default``. A null url, or one without
    ``://``, has an empty host and path. Rules with a null are left out. Pages are not
    shuffled: each batch of hosts and paths is sorted and swept where it is.
    """
    rules = rules.select(F.translate("host", _CAPITALS, _SMALL).alias("host"), "path", "verdict").dropna()
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    passes = rules.count() // RULES_PER_PASS + 1
    found = pages.withColumn("host", host_of(F.col(url_column))).withColumn("path", path_of(F.col(url_column)))
    answers = []
    for k in range(passes):
        by_host: dict[str, dict[str, str]] = {}
        for host, path, verdict in rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(passes)) == k).collect():
            by_host.setdefault(host_key(host), {})[path] = verdict
        answers.append(_decider(pages.sparkSession.sparkContext.broadcast(by_host))("host", "path"))
    names = [f"__pass{k}" for k in range(passes)]
    found = found.select("*", *[a.alias(n) for a, n in zip(answers, names, strict=True)])
    ranked = [F.struct(F.length(f"{n}.host").alias("a"), F.length(f"{n}.path").alias("b"), F.col(n).alias("rule")) for n in names]
    best = (F.greatest(*ranked) if passes > 1 else ranked[0])["rule"]
    return found.withColumn("rule", F.concat(best["host"], best["path"])).withColumn("verdict", F.coalesce(best["verdict"], F.lit(default))).drop(*names)
