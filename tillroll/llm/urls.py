"""Column expressions for parsing URLs and matching them against manually maintained allow/block rules."""

import string
from collections.abc import Mapping, Sequence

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

from tillroll.functions import ColumnOrName, as_column

# Common multi-label public suffixes. For any other host, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, without the query string or fragment; empty for a null URL or one without ``://``."""
    return _extract_url_part(url, 2)


def site_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, since they do not identify a different site."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def extract_domain_and_suffix(
    hostname: Column, suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> tuple[Column, Column]:
    """Return a hostname's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    n_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [suffix for suffix in suffixes if suffix.count(".") + 1 == count]
        n_labels = when(
            substring_index(hostname, ".", -count).isin(candidates), count
        ).otherwise(n_labels)
    domain, suffix = (
        call_function("substring_index", hostname, lit("."), -count)
        for count in (n_labels + 1, n_labels)
    )
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)\z")
    return when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)


def find_longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no rule matches.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule applies to its host and all subdomains, and
    matches paths by prefix. Ties are broken in favour of the longer host.
    """
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("A rule must be host/path, and its verdict allow or block")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        rule_host, rule_path = rule.split("/", 1)
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(f"/{rule_path}")
        match_exprs.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(
        coalesce(as_column(url).cast("string"), lit("")), _HOST_AND_PATH, group
    )
