"""Column expressions for domain names, hostnames, domain lists and rule patterns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def first_domain_from_array(domains: str) -> Column:
    """Return the first array element (the visited domain), or ``''`` if the array is empty."""
    return expr(f"if(array_size({domains}) = 0, '', get({domains}, 0))")


def first_domain_from_string(text: str) -> Column:
    """Parse the first element of ``[a, b]``, up to the first comma or, if there is none, the first ``]``.

    The opening bracket is optional.
    """
    body = f"if(startswith({text}, '['), substr({text}, 2), {text})"
    return expr(f"substring_index({body}, if(contains({text}, ','), ',', ']'), 1)")


def ascii_lower(name: Column | str) -> Column:
    """Lowercase ASCII letters only, as DNS does. Other characters are unchanged."""
    return translate(name, ascii_uppercase, ascii_lowercase)


def normalize_name(name: str) -> Column:
    """Trim a name, lowercase its ASCII letters and strip any port and trailing dot."""
    return regexp_replace(ascii_lower(trim(name)), r"\.?(:[0-9]+)?\z", "")


def canonical_site_name(name: str) -> Column:
    """Normalize a name and strip any leading ``www.`` so that its variants compare equal."""
    return regexp_replace(normalize_name(name), r"\A(www\.)++", "")


def needs_normalization(name: Column) -> Column:
    """Check for uppercase ASCII letters, surrounding spaces or a trailing dot, which break exact matching."""
    return name.rlike(r"[A-Z]|\A |[ .]\z")


def domain_suffixes(name: str) -> Column:
    """Return all dot-separated suffixes of a name, including the name itself: ``c``, ``b.c``, ``a.b.c``."""
    return expr(
        f"transform(split({name}, '[.]'), (part, i) -> substring_index({name}, '.', -1 - i))"
    )


def extract_words(name: str, min_length: int) -> Column:
    """Extract the distinct sequences of at least ``min_length`` ASCII letters from the lowercased name."""
    return array_distinct(
        regexp_extract_all(ascii_lower(name), lit(f"[a-z]{{{min_length:d},}}"), 0)
    )


def wildcard_regex(pattern: str) -> Column:
    """Convert a wildcard pattern to a regex: ``%`` matches zero or more characters and ``_`` exactly one."""
    escaped = rf"regexp_replace({pattern}, r'[\p{{Punct}}&&[^%_]]', r'\\$0')"
    return expr(
        f"concat('(?s)', replace(regexp_replace({escaped}, '%+', '.*'), '_', '.'))"
    )


def longest_literal(pattern: str) -> Column:
    """Return the longest literal substring of a wildcard pattern. Every match must contain this substring."""
    return expr(
        f"array_max(transform(split({pattern}, '[%_]'), x -> struct(length(x) AS n, x AS piece))).piece"
    )


def safe_folder_name(text: str) -> Column:
    """Sanitize ``text`` into a portable folder name. Altered names get a hash suffix to avoid collisions."""
    sanitized = f"left(regexp_replace(lower({text}), '[^a-z0-9]+', '_'), 64)"
    return expr(
        f"if({text} != '' AND {sanitized} = {text}, {text}, concat({sanitized}, '-', left(sha2({text}, 256), 16)))"
    )
