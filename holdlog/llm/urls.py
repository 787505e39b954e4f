"""URL filtering with a small set of host and path rules and a blocklist of any size.

Blocklist URLs are compared in canonical form. A blocked Bloom filter rules out nearly all unlisted
pages on the map side. Only candidate matches are shuffled into a hash join with the blocklist, which
removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from holdlog.llm.bloom import MAX_BLOCKS, BlockedBloom
from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"
# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded form (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = r"^%(2D|2E|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and a `listed` flag for each row.

    Both inputs need a `url` column. The longest matching rule applies, with ties going to block rules.
    If no rule matches, a page is blocked when its canonical URL matches that of a `blocklist` row.

    A URL that is null or lacks "://" has an empty host and path and no canonical form. It is never
    listed, and is ignored in the blocklist. Duplicate pages and null IDs are preserved; the blocklist is
    deduplicated. An empty blocklist blocks nothing, and empty `pages` returns no rows. `max_blocks` caps
    the Bloom filter size and does not affect the result.
    """
    url = col("url").cast("string")
    canonical = canonical_url(url).alias("canonical_url")
    listed_urls = materialize(blocklist.select(canonical).dropna().distinct())
    parsed = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical,
    )

    candidates, non_candidates = BlockedBloom.of(
        listed_urls, "canonical_url", max_blocks
    ).split(parsed, "canonical_url")
    lookup = listed_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined = join_by_key(candidates, lookup, ["canonical_url"], "left")
    flagged = joined.unionByName(non_candidates, allowMissingColumns=True).fillna(
        {"listed": False}
    )

    rule = _longest_matching_rule(rules, col("host"), col("path"))
    verdict = coalesce(rule.verdict, when(col("listed"), BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return flagged.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "canonical_url",
        "listed",
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks "://".

    Drops the scheme, credentials, "www.", default ports, the fragment, tracking parameters and empty path
    segments. Also decodes unreserved characters, resolves "." and "..", and sorts the query parameters.
    """
    trimmed = btrim(url, lit(" \t\r\n"))
    host = regexp_replace(
        _extract_host(trimmed), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    segments = split(_normalize_percent_encoding(_extract_url_part(trimmed, 2)), "/")
    path = array_join(
        aggregate(
            segments, array(lit("")).cast("array<string>"), _resolve_path_segment
        ),
        "/",
    )
    params = split(_normalize_percent_encoding(_extract_url_part(trimmed, 3)), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", concat(host, path), query))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, greatest(size(path) - 1, lit(1)))
    return (
        when(segment.isin("", "."), path)
        .when(segment == "..", parent)
        .otherwise(array_append(path, segment))
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = upper(left(part, lit(3)))
        rest = substr(part, lit(4))
        decoded = unhex(substr(escape, lit(2))).cast("string")
        return (
            when(escape.rlike(_UNRESERVED_ESCAPE_PATTERN), concat(decoded, rest))
            .when(escape.rlike("^%[0-9A-F]{2}"), concat(escape, rest))
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in rules_by_priority
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
