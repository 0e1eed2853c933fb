"""Column expressions for parsing URLs and matching them against allow and block rules."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. A top-level domain always counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au edu.au org.au co.nz co.jp ne.jp co.kr co.in co.za "
    "com.ar com.br com.cn com.hk com.mx com.sg com.tr com.tw"
).split()


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column | str) -> Column:
    """Extract the host with A-Z lowercased, or '' if there is none.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or '' if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host + path) and its ``verdict``, or null.

    Ties go to the rule with the longer host, then to the block rule.
    """

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(is_match, struct(*fields))

    no_match = lit(None).cast("struct<rule string, verdict string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def host_name(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a host, as they do not identify the site."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def suffix_and_domain(
    hostname: Column, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> tuple[Column, Column]:
    """Return a hostname's longest public suffix and registered domain (the suffix plus one label).

    For an IP address, the suffix is empty and the domain is the address itself.
    """
    n_suffix_labels = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        suffixes = [
            suffix for suffix in public_suffixes if suffix.count(".") + 1 == n_labels
        ]
        n_suffix_labels = when(
            substring_index(hostname, ".", -n_labels).isin(suffixes), n_labels
        ).otherwise(n_suffix_labels)

    def get_last_labels(n_labels: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -n_labels)

    is_ip_address = hostname.rlike(r"^(\[.*|[\d.]+)\z")
    suffix = when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels))
    return suffix, when(is_ip_address, hostname).otherwise(
        get_last_labels(n_suffix_labels + 1)
    )
