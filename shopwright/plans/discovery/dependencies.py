"""Discover candidate keys and functional dependencies within a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.operators.dependencies import (
    Dependency,
    measure_dependencies,
    find_minimal_keys,
    find_approximate_dependencies,
)
from shopwright.operators.lattice import MAX_COLUMNS, find_candidate_keys
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.shop import (
    Source,
    open_matching_tables,
    open_with_inferred_schemas,
)

# Functional dependencies that could indicate 3NF violations in the legacy model.
CANDIDATE_DEPENDENCIES = (
    Dependency("endereco_cliente", ("cep",), "cidade"),
    Dependency("endereco_cliente", ("cep",), "uf"),
    Dependency("endereco_cliente", ("cidade",), "uf"),
    Dependency("produto", ("sku",), "nome_produto"),
    Dependency("estoque_produto", ("produto_id",), "qtd_disponivel"),
    Dependency("pedido", ("endereco_entrega_id",), "cliente_id"),
    Dependency("item_pedido", ("produto_id",), "preco_unitario"),
    Dependency("item_pedido", ("pedido_id", "produto_id"), "preco_unitario"),
    Dependency("pagamento", ("pedido_id",), "forma_id"),
)


def discover_keys(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = EXPORTED_TABLES,
    max_width: int = 2,
) -> DataFrame:
    """Find all minimal unique combinations of up to ``max_width`` columns, ignoring rows with nulls.

    A combination with no nulls is a primary key candidate. Coincidentally unique combinations are
    included, since the data alone cannot distinguish them from real keys.
    """
    frames = open_matching_tables(spark, source, tables)
    # Single-column frequencies are enough to resolve most pairs, across all tables at once.
    return (
        find_minimal_keys(frames)
        if max_width == 2
        else find_candidate_keys(frames, max_width)
    )


def discover_wide_keys(
    spark: SparkSession, source: Source, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Find all minimal unique column combinations of any width, including natural keys."""
    return discover_keys(spark, source, tables, MAX_COLUMNS)


def check_dependencies(
    spark: SparkSession,
    source: Source,
    candidates: Sequence[Dependency] = CANDIDATE_DEPENDENCIES,
) -> DataFrame:
    """Validate candidate functional dependencies against all rows.

    A dependency that holds with a non-key determinant indicates redundant data and violates
    third normal form.
    """
    frames = open_with_inferred_schemas(
        spark, source, sorted({c.table for c in candidates})
    )
    return measure_dependencies(frames, candidates).selectExpr(
        "* EXCEPT (counted_rows)",
        "violating_groups = 0 AS holds",
        "violating_groups = 0 AND counted_rows > group_count AS breaks_3nf",
    )


def discover_dependencies(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = EXPORTED_TABLES,
    tolerance: float = 0.02,
) -> DataFrame:
    """Find approximate functional dependencies whose determinant is a single non-key column.

    Each is a candidate for normalization into a separate table. Only rows with a repeated
    determinant value can violate a dependency, so ``tolerance`` is a fraction of those rows. Every
    non-unique, non-constant column is tested against every other. A dependency may be spurious if
    ``repeated_share`` is near 0 (few rows test it) or ``majority_share`` is near 1 (the dependent
    column is almost constant).
    """
    return find_approximate_dependencies(
        open_matching_tables(spark, source, tables), tolerance
    )
