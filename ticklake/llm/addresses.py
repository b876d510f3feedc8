"""Column expressions for parsing URLs. All return null for a URL without a host."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY_PREFIX_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, stripping any port, leading ``www.`` or trailing dot."""
    host = F.lower(
        F.regexp_extract(url, _AUTHORITY_PREFIX_PATTERN + r"([^/?#:\s]+)", 1)
    )
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def extract_domain(host: Column) -> Column:
    """Extract the registered domain: the last two labels, or three for a suffix like ``co.uk``."""
    has_compound_suffix = host.rlike(r"\.(ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}$")
    last_two, last_three = (
        F.substring_index(host, ".", -label_count) for label_count in (2, 3)
    )
    return F.when(has_compound_suffix, last_three).otherwise(last_two)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain (the last label of the host)."""
    return F.substring_index(host, ".", -1)


def extract_path_section(url: Column) -> Column:
    """Extract the first directory of the URL path; an empty string for a root-level page."""
    section = F.regexp_extract(
        url, _AUTHORITY_PREFIX_PATTERN + r"[^/?#]+/([^/?#]*)/", 1
    )
    return F.when(extract_host(url).isNotNull(), section)
