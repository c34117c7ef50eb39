"""Allowing and blocking urls by host and path rules held in a trie.

The trie is keyed by host labels from the right and then by path segments. It is built on
the driver from a list of rules and broadcast once; each url walks down its own labels only,
whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.store import Shared

ALLOW, BLOCK = "allow", "block"
# A trie of this many rules takes about 2 GB in a Python worker; longer lists are refused.
MAX_RULES = 2_000_000

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


class RuleTrie:
    """Finds the longest rule that fits a host and path.

    A rule ``host/path`` fits its host and every subdomain, when the url's path starts with
    the rule's. Of several, the one with the longest text wins, then the longest host.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.hosts: dict = {}
        for count, (verdict, rule) in enumerate(rules):
            if count >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            if verdict not in (ALLOW, BLOCK) or "/" not in rule:
                raise ValueError(f"not a rule: {verdict} {rule}")
            host, slash, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            # Paths hang under the key None, which no label can be. A path ends in the start
            # of a segment, often empty.
            node = node.setdefault(None, {})
            *segments, start = (slash + path).split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault(None, {})[start] = (len(rule), len(host), rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the winning rule, or None."""
        best, node = None, self.hosts
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            below = node.get(None)
            for segment in segments:
                if below is None:
                    break
                for start, found in below.get(None, {}).items():
                    if segment.startswith(start) and (best is None or found > best):
                        best = found
                below = below.get(segment)
        return best and best[2:]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each url.

    ``rules`` are (verdict, ``host/path``) pairs. Urls that no rule fits, null and malformed
    ones included, get a null rule and the ``default`` verdict. Existing columns of these four
    names are replaced; rows are neither dropped nor merged.
    """
    trie = Shared(pages.sparkSession, RuleTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for text in urls:
            host, path = host_and_path(text)
            rows.append((host, path, *(trie.value.find(host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    found = pages.withColumn("__judged", judged(F.col(url)))
    return found.withColumns({c: F.col(f"__judged.{c}")
                              for c in ("host", "path", "rule", "verdict")}).drop("__judged")
