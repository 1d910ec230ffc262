"""Profile relationships between tables: foreign key discovery, cardinality and key skew."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shopwright.operators.inclusion import compute_key_overlaps
from shopwright.operators.rules import compute_fan_out
from shopwright.operators.sketches import estimate_coverage, find_heavy_hitters
from shopwright.operators.stacking import ColumnSet, single_columns
from shopwright.runtime import inline_table
from shopwright.schema.legacy import EXPORTED_TABLES, LEGACY
from shopwright.sources.shop import Source, open_matching_tables, open_shop

# An export is not a consistent snapshot, so even a true foreign key has some orphans.
MIN_COVERAGE_PCT = 90

_EXPORT_MODEL = LEGACY.only(*EXPORTED_TABLES)
_SKEWED_COLUMNS = (
    ColumnSet("pedido", ("cliente_id",)),
    ColumnSet("avaliacao_produto", ("cliente_id",)),
    ColumnSet("item_pedido", ("produto_id",)),
    ColumnSet("avaliacao_produto", ("produto_id",)),
    ColumnSet("pedido_cupom", ("cupom_id",)),
)


def matches_parent_name(column: str, parent_table: str, parent_key: str) -> bool:
    """Return whether a column name's first token is the parent table name or a token of its key."""
    return column.split("_")[0] in (parent_table, *parent_key.split("_"))


def discover_foreign_keys(
    spark: SparkSession, source: Source, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """For each bigint column, rank the keys that contain at least 90% of its distinct values.

    A key is a unique, non-null bigint column. Sequential ids overlap by coincidence, so the results
    are only candidates. They are ranked by matched value count, then by name match.
    """
    dfs = open_matching_tables(spark, source, tables)
    columns = single_columns(dfs, ["bigint"])
    rank_order = "matched_values DESC, name_match DESC, parent_table, parent_column"
    return (
        compute_key_overlaps(dfs, columns)
        .filter(f"100 * matched_values >= {MIN_COVERAGE_PCT} * distinct_values")
        .join(broadcast(_column_pairs(spark, columns)), ["child_id", "parent_id"])
        .selectExpr(
            "child_table",
            "child_column",
            "parent_table",
            "parent_column",
            "distinct_values",
            "matched_values",
            "name_match",
            f"row_number() OVER (PARTITION BY child_id ORDER BY {rank_order}) AS candidate_rank",
        )
    )


def approx_reference_coverage(
    spark: SparkSession, source: Source, sample_size: int = 4096
) -> DataFrame:
    """Estimate the fraction of each id column's distinct values found in each declared key.

    This shortlists foreign keys without shuffling any table. At the default sample size, the
    standard error is below 0.008. Results are exact for columns with fewer values than the sample.
    """
    shop = open_shop(spark, source)
    dfs = {name: shop[name] for name in EXPORTED_TABLES}
    keys = [
        ColumnSet.filled(t.name, t.id)
        for t in _EXPORT_MODEL.values()
        if len(t.primary_key) == 1
    ]
    candidates = [
        c for c in single_columns(dfs, ["bigint"], with_nulls=False) if c not in keys
    ]
    return estimate_coverage(dfs, candidates, keys, sample_size)


def relationship_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the fan-out of every declared relationship between legacy tables.

    ``cardinality`` is observed in the data, 1:1 or 1:N. ``many_to_many`` comes from the schema:
    the column is one of the two columns in a bridge table's key.
    """
    return compute_fan_out(open_shop(spark, source), _EXPORT_MODEL)


def approx_heavy_keys(
    spark: SparkSession, source: Source, share: float = 0.01, tolerance: float = 0.005
) -> DataFrame:
    """Find heavy hitters among customer, product and coupon keys, with estimated row counts.

    Every value that accounts for at least ``share`` of a table's rows is included. Values more
    than ``tolerance`` below that threshold are excluded.
    """
    shop = open_shop(spark, source)
    dfs = {column.table: shop[column.table] for column in _SKEWED_COLUMNS}
    return find_heavy_hitters(dfs, _SKEWED_COLUMNS, share, tolerance)


def _column_pairs(spark: SparkSession, columns: Sequence[ColumnSet]) -> DataFrame:
    """Build a lookup from child and parent ids to their names and a ``name_match`` flag."""
    rows = []
    for (child_id, child), (parent_id, key) in permutations(enumerate(columns), 2):
        name_match = child.name.split("_")[0] != "id" and matches_parent_name(
            child.name, key.table, key.name
        )
        rows.append(
            (
                child_id,
                parent_id,
                child.table,
                child.name,
                key.table,
                key.name,
                name_match,
            )
        )
    schema = """child_id int, parent_id int, child_table string, child_column string,
                parent_table string, parent_column string, name_match boolean"""
    return inline_table(spark, rows, schema)
