"""Supported countries and country lookup expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from weatherloom.functions.text import to_sql_literals

# Supported country codes and names, grouped by continent. Station IDs are prefixed with the country code.
COUNTRIES = {
    "North America": {"US": "United States", "CA": "Canada", "MX": "Mexico"},
    "South America": {"BR": "Brazil", "AR": "Argentina", "CL": "Chile"},
    "Europe": {
        "UK": "United Kingdom",
        "GM": "Germany",
        "FR": "France",
        "IT": "Italy",
        "SP": "Spain",
        "SW": "Sweden",
        "NO": "Norway",
    },
    "Africa": {
        "SF": "South Africa",
        "NI": "Nigeria",
        "EG": "Egypt",
        "KE": "Kenya",
        "MO": "Morocco",
    },
    "Asia": {
        "IN": "India",
        "CH": "China",
        "JA": "Japan",
        "SG": "Singapore",
        "SA": "Saudi Arabia",
        "TU": "Turkey",
    },
    "Oceania": {"AS": "Australia", "NZ": "New Zealand"},
}

CONTINENTS = tuple(COUNTRIES)
NAME_BY_CODE = {
    code: name for countries in COUNTRIES.values() for code, name in countries.items()
}
CONTINENT_BY_CODE = {
    code: continent for continent, countries in COUNTRIES.items() for code in countries
}
SUPPORTED_COUNTRY_CODES = tuple(NAME_BY_CODE)
UNKNOWN = "Unknown"
IS_SUPPORTED_COUNTRY_SQL = (
    f"country_code IN ({to_sql_literals(SUPPORTED_COUNTRY_CODES)})"
)


def country_code() -> Column:
    """Extract the country code from the first two characters of ``station_id``."""
    return expr("substring(station_id, 1, 2) AS country_code")


def is_supported_country() -> Column:
    """Check whether ``country_code`` is supported (case-sensitive)."""
    return expr(IS_SUPPORTED_COUNTRY_SQL)


def country_name(code_expr: str = "country_code") -> Column:
    """Look up the country name for the code given by the SQL expression ``code_expr``."""
    return expr(label_sql(NAME_BY_CODE, code_expr)).alias("country_name")


def continent(code_expr: str = "country_code") -> Column:
    """Look up the continent for the country code given by the SQL expression ``code_expr``."""
    return expr(label_sql(CONTINENT_BY_CODE, code_expr)).alias("continent")


def label_sql(labels: Mapping[str, str], code_expr: str = "country_code") -> str:
    """Build SQL that looks up the country code ``code_expr`` in ``labels``, defaulting to ``UNKNOWN``."""
    entries = ", ".join(to_sql_literals(entry) for entry in labels.items())
    return f"coalesce(try_element_at(map({entries}), {code_expr}), '{UNKNOWN}')"
