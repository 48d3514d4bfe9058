"""URL rules, found by their rarest literal token.

Running every rule's regular expression on every URL costs rules times URLs.
Each rule is filed under the one of its literal tokens that the URLs contain
least often; a URL's tokens fetch the few rules that could fit, and only their
expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[^./?#=&:_-]+")
_TOKEN_SQL = "[./?#=&:_-]+"


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` for URLs that match.

    ``text`` is a host and the start of a path, like ``example.com/en/``, which
    fits that host and all its subdomains; or, with ``anywhere``, words that
    stand next to each other in the host or path, like ``casino-win``, in upper
    or lower case.
    """

    verdict: str
    text: str
    anywhere: bool = False

    def expression(self) -> re.Pattern[str]:
        literal = re.escape(self.text.lower() if self.anywhere else self.text)
        return re.compile(rf"(?:.*[./_-])?{literal}(?:[./_-]|$)" if self.anywhere else rf"(?:[^/]*\.)?{literal}", re.S)

    def tokens(self) -> list[str]:
        """Words that any matching URL has whole; a path may go on after its last word."""
        words = _TOKEN.findall(self.text.lower() if self.anywhere else self.text)
        return words if self.anywhere or self.text[-1:] in "./?#=&:_-" else words[:-1]


def parse_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(url.contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class RuleIndex:
    """Rules by their rarest token; rules without a token are tried on every URL."""

    def __init__(self, rules: Iterable[UrlRule], frequencies: dict[str, int]):
        self.by_token: defaultdict[str, list[tuple[UrlRule, re.Pattern[str]]]] = defaultdict(list)
        self.always: list[tuple[UrlRule, re.Pattern[str]]] = []
        for rule in rules:
            tokens = rule.tokens()
            home = self.by_token[min(tokens, key=lambda t: (frequencies.get(t, 0), t))] if tokens else self.always
            home.append((rule, rule.expression()))

    def best(self, address: str) -> UrlRule | None:
        """The fitting rule that comes first: hosts before words anywhere, then the longest text."""
        lowered = address.lower()
        tokens = {*_TOKEN.findall(address), *_TOKEN.findall(lowered)} & self.by_token.keys()
        tried = [*self.always, *(entry for token in tokens for entry in self.by_token[token])]
        fitting = [rule for rule, pattern in tried if pattern.match(lowered if rule.anywhere else address)]
        return max(fitting, key=lambda r: (not r.anywhere, len(r.text), r.text, r.verdict), default=None)


def token_frequencies(addresses: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How many addresses hold each token of the rules; at most one entry per token of a rule."""
    wanted = sorted({token for rule in rules for token in rule.tokens()})
    if not wanted:
        return {}
    address = F.concat_ws("", "host", "path")
    held = F.array_union(F.split(address, _TOKEN_SQL), F.split(F.lower(address), _TOKEN_SQL))
    tokens = F.array_intersect(held, F.array(*map(F.lit, wanted)))
    return {r.token: r["count"] for r in addresses.select(F.explode(tokens).alias("token")).groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, matched.

    ``rule`` is the text of the host rule that decides, else null; ``matched``
    is that of any rule that decides.  Without a fitting rule the verdict is
    ``default``, also for a null URL or one without ``://``.  The rules are sent
    to all tasks, so they should fit in memory.
    """
    url = F.col("url")
    host, path = parse_url(url)
    addresses = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    index = RuleIndex(rules, token_frequencies(addresses, rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.best(h + p) for h, p in zip(batch.column("host").to_pylist(),
                                                       batch.column("path").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r.text if r and not r.anywhere else None for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string()),
                 pa.array([r.text if r else None for r in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict", "matched"])

    return addresses.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string, matched string")
