"""Judges web addresses by site rules and wildcard patterns, all in one pass over each address.

Patterns are read against ``.host/path``, with the host in lower case and query
and fragment left out. ``*`` stands for any characters but ``/``, ``**`` for any
at all. All patterns share one Shift-And automaton: every position of every
pattern is a bit of one long integer, and each character of an address moves all
of them at once. The cost of an address grows with its length, not with the
number of patterns that could fit.

A site rule such as ``example.org/en/`` holds for that host and its subdomains
where the path starts as written; of several the longest wins. Addresses without
a site rule are blocked if an unwanted pattern fits, and allowed otherwise. A
null address, or one without ``://``, has an empty host and path; no pattern fits it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import table

# Whole sites and parts of sites that a corpus leaves out or keeps whatever their name says.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Host names of advertising and gambling sites.
UNWANTED = ("*-bets**", "*casino**", "*cheap-**", "*pills**", "*poker**", "*spam**", "*viagra**")

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def site_pattern(rule: str) -> str:
    """The pattern of a site rule: its host or a subdomain, and a path that starts as written."""
    host, _, path = rule.partition("/")
    return f"*.{host}/{path}**"


class Automaton:
    """Matches many patterns at once; of those that fit an address the last in order is reported."""

    def __init__(self, patterns: Iterable[str]):
        # Bit masks: where patterns begin and end, which bits a character leads to, and which it leaves in place.
        self.begin = self.end = self.within = self.across = 0
        self.enter: dict[str, int] = defaultdict(int)
        self.order: dict[int, int] = {}
        bit = 1
        for number, pattern in enumerate(patterns):
            self.begin |= bit
            for token in re.findall(r"\*\*|.", pattern, re.DOTALL):
                if token == "**":
                    self.across |= bit
                elif token == "*":
                    self.within |= bit
                else:
                    bit <<= 1
                    self.enter[token] |= bit
            self.end |= bit
            self.order[bit.bit_length()] = number
            bit <<= 1
        self.enter, self.within = dict(self.enter), self.within | self.across

    def last(self, address: str) -> int | None:
        """The number of the last pattern that fits the whole address, or None."""
        state, enter = self.begin, self.enter
        for c in address:
            state = (state << 1) & enter.get(c, 0) | state & (self.across if c == "/" else self.within)
            if not state:
                return None
        return self.order.get((state & self.end).bit_length())


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def judge(pages: DataFrame, site_rules: dict[str, str] = SITE_RULES, unwanted: Iterable[str] = UNWANTED, url: str = "url") -> DataFrame:
    """Add ``address``: host, path, the site rule that fits (else null) and the verdict, ``allow`` or ``block``.

    A column of that name is replaced; all others, and repeated rows, stay.
    """
    sites = sorted(site_rules, key=len)
    rules = [None for _ in unwanted] + sites
    automaton = Automaton([*unwanted, *map(site_pattern, sites)])

    @F.arrow_udf("rule string, verdict string")
    def decide(addresses: pa.Array) -> pa.Array:
        fits = [automaton.last(a) for a in addresses.to_pylist()]
        named = [None if k is None else rules[k] for k in fits]
        verdicts = ["allow" if k is None else site_rules.get(rule, "block") for k, rule in zip(fits, named)]
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    parts = {"host": host(F.col(url)), "path": path(F.col(url))}
    found = decide(F.concat(F.lit("."), *parts.values()))
    return pages.withColumn("address", F.struct(*[c.alias(n) for n, c in parts.items()], found["rule"].alias("rule"), found["verdict"].alias("verdict")))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's address; one row per row of ``pages``."""
    return judge(table(spark, source_dir, "pages").select("page_id", "url")).select("page_id", "address.*")
