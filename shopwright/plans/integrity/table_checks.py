"""Check stored legacy rows against the constraints of the legacy and normalized models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import literal, unpivot
from shopwright.operators import rules
from shopwright.operators.frames import union_all
from shopwright.schema.legacy import LEGACY, STOCK
from shopwright.schema.normalized import STRICT
from shopwright.schema.spec import Table
from shopwright.sources.catalogs import read_catalog
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.shop import (
    Source,
    restrict_model_to_export,
    open_shop,
    open_with_inferred_schemas,
)

log = logging.getLogger(__name__)


class ValidationFailed(RuntimeError):
    """Raised when tables violate constraints in a validation that is required to pass."""


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values that are missing from their parent table or code list.

    Nulls pass, as do rows whose parent exists but is itself an orphan.
    """
    shop = open_shop(spark, source)
    return rules.find_missing_parents(shop, restrict_model_to_export(LEGACY, shop))


def check_value_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored numbers that violate a sign or range rule of the normalized model. Nulls pass."""
    shop = open_shop(spark, source)
    return union_all(
        _find_out_of_range_values(shop[table.name], table)
        for table in STRICT.data_tables
        if _range_rules(table)
    )


def check_coupon_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Find coupons with both a percentage and a fixed amount, or neither, and count their uses."""
    shop = open_shop(spark, source)
    use_counts = (
        shop["pedido_cupom"].groupBy("cupom_id").count().toDF("id_cupom", "uses")
    )
    return (
        shop["cupom_desconto"]
        .filter("(percentual IS NULL) = (valor_fixo IS NULL)")
        .join(use_counts, "id_cupom", "left")
        .selectExpr(
            "id_cupom AS coupon_id",
            "codigo AS code",
            "IF(percentual IS NULL, 'neither', 'both') AS problem",
            "coalesce(uses, 0) AS use_count",
        )
    )


def validate_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    must_pass: bool = False,
    catalog: Location | None = None,
) -> DataFrame:
    """Count the violations of every rule of the normalized model in the unrepaired legacy tables.

    Writes the counts as ``violations`` and an overall pass or fail as ``verdict``. With
    ``must_pass``, a failure also raises ``ValidationFailed`` so that a scheduled run can stop. If a
    ``catalog`` file is given, the job validates that catalog's tables and rules instead.
    """
    out = prepare_output_folder(spark, target, "validation", source)
    if catalog is None:
        shop = open_shop(spark, source)
        violation_counts = rules.count_violations(
            shop, restrict_model_to_export(STRICT, shop)
        )
    else:
        model = read_catalog(spark, catalog)
        table_dfs = open_with_inferred_schemas(spark, source, model)
        violation_counts = rules.count_violations(table_dfs, model, with_limits=True)
    return write_verdict(out, violation_counts, must_pass)


def write_verdict(
    out: Folder, violation_counts: DataFrame, must_pass: bool
) -> DataFrame:
    """Write the ``violations`` report and the overall ``verdict``, and return the report."""
    report = out.write_summary("violations", violation_counts)
    verdict = report.selectExpr(
        "IF(sum(violations) > 0, 'fail', 'pass') AS verdict",
        "count(*) AS rules",
        "count_if(violations > 0) AS broken_rules",
    )
    outcome, num_rules, num_violated = out.write("verdict", verdict).first()
    log.info(
        "validation verdict: %s, with %d of %d rules broken",
        outcome,
        num_violated,
        num_rules,
    )
    if num_violated and must_pass:
        raise ValidationFailed(
            f"{num_violated} of {num_rules} rules are broken; see {out.path}"
        )
    return report


def _range_rules(table: Table) -> list[rules.RowRule]:
    return [
        r for r in rules.row_rules(table) if r.kind == "check" and len(r.columns) == 1
    ]


def _find_out_of_range_values(df: DataFrame, table: Table) -> DataFrame:
    range_rules = _range_rules(table)
    name_value_exprs = (
        (
            literal(rule.column_names),
            f"CAST(IF({rule.broken}, {rule.column_names}, NULL) AS decimal(12,2))",
        )
        for rule in range_rules
    )
    return (
        df.filter(" OR ".join(rule.broken for rule in range_rules))
        .selectExpr(
            *table.primary_key, unpivot(name_value_exprs, ("column_name", "value"))
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            "column_name",
            f"{table.primary_key[0]} AS row_id",
            f"{'deposito_id' if table.name == STOCK.name else 'bigint(NULL)'} AS warehouse_id",
            "value",
        )
    )
