"""Column profiling and constraint discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import literal
from shopwright.operators.formats import find_format_violations, infer_text_formats
from shopwright.operators.frames import union_all
from shopwright.operators.implications import Thresholds, mine_conditional_rules
from shopwright.operators.profiling import profile, find_low_cardinality_values
from shopwright.operators.sketches import estimate_distinct_counts
from shopwright.operators.stacking import describe_column_sets, single_columns
from shopwright.operators.suggestions import SuggestionThresholds, suggest_rules
from shopwright.runtime import map_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES, LEGACY
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_matching_tables


def table_row_counts(
    spark: SparkSession, source: Source, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Return the row and column counts of each table in an export."""
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in open_matching_tables(spark, source, tables).items()
    )


def profile_columns(
    spark: SparkSession, source: Source, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Compute the exact null count, distinct count, min and max of every column.

    Numeric, temporal and string types have separate min/max columns. Strings compare by code point.
    """
    return profile(open_matching_tables(spark, source, tables))


def approx_column_distincts(
    spark: SparkSession, source: Source, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Return the non-null count and approximate distinct count of every column.

    Requires a single scan and minimal shuffle. The standard error is below one percent.
    """
    frames = open_matching_tables(spark, source, tables)
    columns = single_columns(frames, with_nulls=False)
    estimates = estimate_distinct_counts(frames, columns)
    return (
        describe_column_sets(frames, columns)
        .join(estimates, "set_id", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "coalesce(row_count, 0) AS non_null_count",
            "coalesce(distinct_estimate, 0) AS distinct_estimate",
        )
    )


def discover_code_columns(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = EXPORTED_TABLES,
    max_values: int = 12,
) -> DataFrame:
    """Return value counts for low-cardinality string and integer columns.

    Such columns are candidates for lookup tables, and their rare values are likely errors.
    """
    return find_low_cardinality_values(
        open_matching_tables(spark, source, tables), max_values
    )


def discover_text_formats(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
    min_coverage: float = 0.95,
    max_formats: int = 8,
) -> DataFrame:
    """Infer the formats of string columns such as postcodes, and count format violations.

    A value's mask has a 9 for each digit and an A for each run of letters. A column's formats are
    the smallest set of masks covering ``min_coverage`` of its values. A column that needs more than
    ``max_formats`` is reported as free text, in one row with no mask. All-null columns are omitted.

    Values that match no format are written to ``deviations`` with their row keys. For tables
    outside the legacy model, the first column is assumed to be the key.
    """
    frames = open_matching_tables(spark, source, tables)
    formats = infer_text_formats(frames, min_coverage, max_formats)
    keys_by_table = {
        name: LEGACY[name].primary_key if name in LEGACY else df.columns[:1]
        for name, df in frames.items()
    }
    output_folder = prepare_output_folder(spark, target, "text-formats", source)
    output_folder.write(
        "deviations", find_format_violations(frames, formats.masks, keys_by_table)
    )
    return formats.report


def discover_conditional_rules(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = EXPORTED_TABLES,
    max_values: int = 12,
    min_share: float = 0.01,
    max_violation_share: float = 0.05,
    min_expected: float = 10,
) -> DataFrame:
    """Mine high-confidence association rules and count the rows that violate them.

    A condition tests whether a column is null, is non-null or, for columns with at most
    ``max_values`` distinct values, equals one of them. An antecedent is a conjunction of conditions
    matching at least ``min_share`` of the rows, of which at most ``max_violation_share`` may fail
    the consequent. To exclude consequents that hold for nearly all rows anyway, the number of
    violations expected by chance must be at least ``min_expected`` and more than twice the observed
    count. Only minimal antecedents are reported for each consequent.
    """
    thresholds = Thresholds(min_share, max_violation_share, min_expected)
    return mine_conditional_rules(
        open_matching_tables(spark, source, tables), max_values, thresholds
    )


def suggest_constraints(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = EXPORTED_TABLES,
    min_support: float = 0.95,
    min_unique_support: float = 0.85,
    max_codes: int = 100,
    outlier_ratio: float = 10.0,
    target: Location | None = None,
) -> DataFrame:
    """Suggest constraints for a corrected model, reporting the violations to fix for each.

    A constraint is suggested when at least ``min_support`` of the rows satisfy it. Uniqueness has a
    lower threshold because duplicates accumulate where it was never enforced. Columns with ID-like
    names are excluded from ordering comparisons.

    A column is categorical if ``min_support`` of its rows share their value with another row. A rare
    value is a valid code unless it is ``outlier_ratio`` times less frequent than the rarest code
    accepted so far. Up to ``max_codes`` codes are listed inline. Larger sets are written to a lookup
    table that the constraint references, unless they are numeric and so likely quantities or IDs.
    """
    thresholds = SuggestionThresholds(
        min_support, min_unique_support, max_codes, outlier_ratio
    )
    rules, lookup_tables = suggest_rules(
        open_matching_tables(spark, source, tables), thresholds
    )
    output_folder = prepare_output_folder(spark, target, "suggested-lookups", source)
    map_concurrently(
        spark,
        lookup_tables,
        lambda name: output_folder.write(name, lookup_tables[name]),
    )
    return rules
