"""Allow and block rules for URLs, kept in a trie.

A rule names a host, which stands for its subdomains too, and the start of a
path. The trie branches by the labels of the host from the last to the first, and
then by the segments of the path, so one walk along a URL meets every rule that
fits it, however many rules there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Rules are broadcast, so there may be no more than this.
MOST_RULES = 5_000_000
URL = re.compile(r"://([^/?#]*)([^?#]*)")
SEGMENT = re.compile("[^/]*/|[^/]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """``verdict`` is ``allow`` or ``block``; ``path`` is empty or starts with a slash."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def rank(self) -> tuple[int, int, bool]:
        """Longer rules win, of equally long ones that with the longer host, and of equal ones the block."""
        return len(self.name), len(self.host), self.verdict == "block"


@dataclass
class Node:
    """A host label or path segment; ``starts`` has rules whose path ends within a segment."""

    hosts: dict[str, Node] = field(default_factory=dict)
    paths: dict[str, Node] = field(default_factory=dict)
    starts: dict[str, Rule] = field(default_factory=dict)
    rule: Rule | None = None


def better(a: Rule | None, b: Rule | None) -> Rule | None:
    return max((r for r in (a, b) if r), key=Rule.rank, default=None)


def build_trie(rules: Iterable[Rule]) -> Node:
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.hosts.setdefault(label, Node())
        *segments, last = SEGMENT.findall(rule.path) or [""]
        for segment in segments:
            node = node.paths.setdefault(segment, Node())
        if last.endswith("/"):
            node = node.paths.setdefault(last, Node())
        if last.endswith("/") or not last:
            node.rule = better(node.rule, rule)
        else:
            node.starts[last] = better(node.starts.get(last), rule)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A to Z) and path; both are empty without ``://``."""
    found = URL.search(url or "")
    return (found[1].translate(CAPITALS), found[2]) if found else ("", "")


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The winning rule among all that fit."""
    best, segments, node = None, SEGMENT.findall(path), root
    for label in reversed(host.split(".")):
        if (node := node.hosts.get(label)) is None:
            break
        best, inner = better(best, node.rule), node
        for segment in segments:
            if inner.starts:
                for end in range(1, len(segment) + 1):
                    best = better(best, inner.starts.get(segment[:end]))
            if (inner := inner.paths.get(segment)) is None:
                break
            best = better(best, inner.rule)
    return best


def judge(spark: SparkSession, url: Column, rules: Iterable[Rule], default: str = "allow") -> Column:
    """Column of (host, path, rule, verdict) for a column of URLs.

    ``rule`` is NULL where none fits, and the verdict is then ``default``. A NULL URL has an empty host and path.
    """
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; {MOST_RULES} are allowed")
    trie = spark.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judged(urls: pa.Array) -> pa.Array:
        rows = []
        for url in urls:
            host, path = split_url(url.as_py())
            rule = longest_match(trie.value, host, path)
            rows.append((host, path, rule.name if rule else None, rule.verdict if rule else default))
        columns = [pa.array([r[at] for r in rows], pa.string()) for at in range(4)]
        return pa.StructArray.from_arrays(columns, ["host", "path", "rule", "verdict"])

    return judged(url)
