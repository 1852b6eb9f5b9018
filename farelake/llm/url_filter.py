"""Allow and block lists of web addresses, matched in one trie of host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICT = "host string, path string, rule string, verdict string"
HOST = re.compile(r"[^/?#]*")
PATH = re.compile(r"[^?#]*")


class Rule(NamedTuple):
    """``action`` (allow or block) for a host with its subdomains and all paths that start with ``path``."""

    action: str
    host: str
    path: str


class PathNode:
    """Rules at one directory of one host: by the rest of their path here, and deeper directories."""

    def __init__(self) -> None:
        self.below: dict[str, PathNode] = {}
        self.rests: dict[str, Rule] = {}


class HostNode:
    """One host label, read from the right; ``paths`` holds the rules of the host that ends here."""

    def __init__(self) -> None:
        self.below: dict[str, HostNode] = {}
        self.paths: PathNode | None = None


def build_trie(rules: Iterable[Rule]) -> HostNode:
    """The trie of all rules; a repeated host and path keeps its first rule."""
    root = HostNode()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")) if rule.host else ():
            node = node.below.setdefault(label, HostNode())
        node.paths = place = node.paths or PathNode()
        *folders, rest = rule.path.split("/")
        for folder in folders:
            place = place.below.setdefault(folder, PathNode())
        place.rests.setdefault(rest, rule)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = HOST.match(rest)[0]
    path = PATH.match(rest, len(host))[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def longest_path(node: PathNode, path: str) -> Rule | None:
    """The rule with the longest path that ``path`` starts with."""
    best, at = None, 0
    while node is not None:
        if node.rests:
            fits = [rest for rest in node.rests if path.startswith(rest, at)]
            best = node.rests[max(fits, key=len)] if fits else best
        end = path.find("/", at)
        node, at = (node.below.get(path[at:end]), end + 1) if end >= 0 else (None, at)
    return best


def match(root: HostNode, host: str, path: str) -> Rule | None:
    """The rule of the most specific host that fits, and of its rules the one with the longest path."""
    nodes, node = [root], root
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        nodes.append(node)
    fits = (longest_path(n.paths, path) for n in reversed(nodes) if n.paths)
    return next((rule for rule in fits if rule), None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that decided) and ``verdict``.

    The trie is broadcast: it is as large as the list of rules the caller holds, whatever
    the number of pages. An address that no rule fits, a null one and one without ``://``
    get ``default`` and a null rule. Columns of ``pages`` with one of the four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        root = trie.value
        for urls in batches:
            rows = []
            for host, path in map(split_url, urls):
                rule = match(root, host, path)
                found = (rule.host + rule.path, rule.action) if rule else (None, default)
                rows.append((host, path, *found))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in new]
    judged = pages.select(*(F.col(f"`{c}`") for c in kept), judge(F.col("url")).alias("judged"))
    return judged.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"judged.{c}") for c in new))
