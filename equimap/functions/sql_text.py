"""SQL text fragments (DuckDB dialect) used by the reference SQL of the queries.

They restate the column expressions of ``equimap.functions.text`` in SQL, so
that reference queries can be written independently of Spark.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    """Strip Unicode white space from both ends."""
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def women_sql(x: str) -> str:
    """True when the trimmed, lower-cased label is f, female, woman or women (null reads as unknown)."""
    return f"(coalesce(lower({trim_sql(x)}), 'unknown') IN ('f', 'female', 'woman', 'women'))"


def district_key_sql(x: str) -> str:
    """The cleaned district text used for gazetteer lookups."""
    s = f"lower({trim_sql(x)})"
    s = f"regexp_replace({s}, '[_-]+', ' ', 'g')"
    s = rf"regexp_replace({s}, '[\s\p{{Z}}]+', ' ', 'g')"
    s = f"replace({s}, 'district of ', '')"
    return f"regexp_replace({s}, ' district$', '')"


def strict_district_sql(x: str) -> str:
    """Scalar subquery: the gazetteer district whose lower case equals the cleaned label."""
    return f"(SELECT min(g.district_name) FROM gazetteer g WHERE lower(g.district_name) = {district_key_sql(x)})"


def clean_text_sql(x: str) -> str:
    """Trimmed, white-space runs collapsed; blank is null."""
    return rf"nullif(regexp_replace({trim_sql(x)}, '[\s\p{{Z}}]+', ' ', 'g'), '')"


def province_sql(x: str) -> str:
    """Scalar subquery: the alias table's province for the cleaned, lower-cased label."""
    return f"(SELECT min(a.province_name) FROM province_aliases a WHERE a.alias = lower({clean_text_sql(x)}))"


def number_sql(x: str) -> str:
    """Text to double when it is a plain decimal number after trimming."""
    t = trim_sql(f"CAST({x} AS VARCHAR)")
    return (rf"CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def title_sql(x: str) -> str:
    """Each run of letters capitalised and the rest of it lower-cased."""
    tokens = rf"regexp_extract_all({x}, '\p{{L}}+|[^\p{{L}}]+')"
    return (f"array_to_string(list_transform({tokens}, lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') "
            f"THEN upper(left(t, 1)) || lower(substr(t, 2)) ELSE t END), '')")


def lenient_district_sql(x: str) -> str:
    """Strict match, else the cleaned label in title case, else the raw label."""
    key = district_key_sql(x)
    return f"coalesce({strict_district_sql(x)}, CASE WHEN {key} <> '' THEN {title_sql(key)} END, {x})"
