"""Schema discovery jobs that infer the structure of undocumented tables from their data.

Unless documented otherwise, jobs use no declared keys or types, and ``tables`` accepts names or
patterns for any Parquet tables in the source (``*`` matches all). Jobs warn about skipped tables.
"""

from shopwright.plans.discovery.catalog import extract_catalog
from shopwright.plans.discovery.columns import (
    approx_column_distincts,
    discover_code_columns,
    discover_conditional_rules,
    discover_text_formats,
    profile_columns,
    suggest_constraints,
    table_row_counts,
)
from shopwright.plans.discovery.dependencies import (
    check_dependencies,
    discover_dependencies,
    discover_keys,
    discover_wide_keys,
)
from shopwright.plans.discovery.inclusions import check_references, discover_inclusions
from shopwright.plans.discovery.normalization import synthesize_third_normal_form
from shopwright.plans.discovery.relationships import (
    approx_heavy_keys,
    approx_reference_coverage,
    discover_foreign_keys,
    relationship_cardinality,
)
from shopwright.plans.discovery.unenforced_keys import discover_near_keys

__all__ = [
    "extract_catalog",
    "table_row_counts",
    "profile_columns",
    "approx_column_distincts",
    "discover_code_columns",
    "discover_text_formats",
    "suggest_constraints",
    "discover_conditional_rules",
    "discover_keys",
    "discover_wide_keys",
    "discover_near_keys",
    "check_dependencies",
    "discover_dependencies",
    "synthesize_third_normal_form",
    "discover_foreign_keys",
    "discover_inclusions",
    "check_references",
    "approx_reference_coverage",
    "relationship_cardinality",
    "approx_heavy_keys",
]
