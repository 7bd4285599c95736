"""Allow or block URLs by longest match against a trie of host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from filmlake.llm.batches import sanitize_utf8, with_row_columns

ALLOW, BLOCK = "allow", "block"

# The trie is broadcast, so the total length of all rules is capped.
MAX_RULE_CHARS = 16 * 2**20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Host labels and path segments never contain a slash, so these sentinel keys cannot collide with them.
_PATHS, _ENDINGS = "/paths", "/endings"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    host = regexp_extract(sanitize_utf8(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(sanitize_utf8(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The longest matching rule takes precedence. Ties go to the longer host, then to the blocking rule.
    If no rule matches, as for a null or malformed URL, ``rule`` is null and the verdict is ``default``.
    Lookup cost is linear in the URL's labels and segments, regardless of the number of rules.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def evaluate_url(host: str, path: str) -> tuple[str | None, str]:
        best_match = max(
            _find_matching_rules(broadcast_trie.value, host, path),
            key=_precedence,
            default=None,
        )
        return (
            (best_match.host + best_match.path, best_match.verdict)
            if best_match
            else (None, default)
        )

    parsed_df = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return with_row_columns(
        parsed_df, evaluate_url, "rule string, verdict string", col("host"), col("path")
    )


def build_trie(rules: Iterable[Rule]) -> dict:
    """Build a nested-dict trie keyed by reversed host labels, full path segments, then the final segment's prefix."""
    root: dict = {}
    total_chars = 0
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a URL rule: {verdict!r}, {host!r}, {path!r}")
        if (total_chars := total_chars + len(host) + len(path)) > MAX_RULE_CHARS:
            raise ValueError(
                f"The rules hold more than {MAX_RULE_CHARS} characters, too many to broadcast"
            )
        host = host.translate(_ASCII_LOWER)
        *segments, segment_prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(segment_prefix),
        ):
            node = node.setdefault(key, {})
        node.setdefault(segment_prefix, set()).add((verdict, host, path))
    return root


def _find_matching_rules(trie: dict, host: str, path: str) -> Iterator[Rule]:
    segments = path.split("/")
    for host_node in _walk_trie(trie, reversed(host.split("."))):
        for path_node, segment in zip(
            _walk_trie(host_node.get(_PATHS, {}), segments), segments
        ):
            for prefix_length, rules_by_prefix in path_node.get(_ENDINGS, {}).items():
                yield from map(
                    Rule._make, rules_by_prefix.get(segment[:prefix_length], ())
                )


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and each descendant along ``keys``, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK
