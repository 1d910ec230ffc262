"""Discover and validate inclusion dependencies on composite and string keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import to_json_object, literal, aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.references import (
    REFERENCE_SCHEMA,
    Inclusion,
    Reference,
    declared_references,
    find_inclusions,
    orphan_rows,
    orphans,
    with_sample,
)
from shopwright.plans.discovery.catalog import infer_model, with_references
from shopwright.runtime import inline_table, materialize, map_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES, RAW_FEED
from shopwright.sources import feed
from shopwright.sources.catalogs import read_catalog, write_catalog
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import (
    Shop,
    Source,
    list_tables,
    open_matching_tables,
    open_shop,
    open_with_inferred_schemas,
)

_ORPHANS_SCHEMA = f"{REFERENCE_SCHEMA}, row_key string, value string, problem string, unknown_columns string"


def discover_inclusions(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
    max_orphan_share: float = 0.2,
) -> DataFrame:
    """Find composite and string-based references, and write their ``orphans``.

    A reference maps ID or string columns of a child table to a unique column combination of a parent.
    Rows with nulls in those columns are skipped. At most ``max_orphan_share`` of the rest may be
    orphans, for the full reference and for each subset of it. Coincidental matches are included.
    References on a single ID column are handled by ``discover_foreign_keys``.

    If the source contains the raw feed, each record type is also tested as a child table named
    ``carga_bruta.<type>``, with its fields as string columns.
    """
    parents = open_matching_tables(spark, source, tables)
    has_feed = RAW_FEED.name in list_tables(spark, source)
    frames = parents | (
        _parse_record_tables(open_shop(spark, source)) if has_feed else {}
    )

    def should_report(inclusion: Inclusion) -> bool:
        child, _ = inclusion.reference.sets
        dtypes = [dict(frames[child.table].dtypes)[column] for column in child.columns]
        return inclusion.to_key and dtypes != ["bigint"]

    sampled = with_sample(frames)
    inclusions = list(
        filter(should_report, find_inclusions(sampled, parents, max_orphan_share))
    )
    output_folder = prepare_output_folder(spark, target, "inclusions", source)
    output_folder.write(
        "orphans",
        orphans(sampled, [inc.reference for inc in inclusions if inc.orphan_rows]),
    )
    rows = [
        (*inc.reference.names, inc.checked_rows, inc.orphan_rows) for inc in inclusions
    ]
    return inline_table(
        spark, rows, f"{REFERENCE_SCHEMA}, checked_rows bigint, orphan_rows bigint"
    )


def check_references(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    catalog: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> DataFrame:
    """Return rows that violate a composite or string-based reference, with the violation type.

    References are read from the ``catalog`` file. If none is given, they are inferred from the
    tables and written to ``catalog.json``, which can be edited and used to validate later exports.

    Returns one row per reference and orphan, with its ``row_key`` and referencing ``value`` as JSON
    objects. Tables without a primary key use the whole row as the key. ``problem`` is
    ``unknown_value`` if the values of ``unknown_columns`` are missing from the parent, or
    ``mismatch`` if they all exist but not in the same row (e.g. an order sent to another customer's
    address). Rows with a null referencing column pass. Full orphan rows are written to
    ``orphans/<table>``, and a rerun overwrites the output for the tables it checks.
    """
    output_folder = prepare_output_folder(spark, target, "reference-check", source)
    if catalog is None:
        frames = open_matching_tables(spark, source, tables)
        catalog = write_catalog(
            output_folder, with_references(infer_model(frames), frames)
        )
    model = read_catalog(spark, catalog)
    references = declared_references(model)
    child_tables = sorted({reference.child for reference in references})
    frames = open_with_inferred_schemas(
        spark, source, {*child_tables, *(ref.parent for ref in references)}
    )
    empty_df = inline_table(spark, [], _ORPHANS_SCHEMA)
    reference_cols = empty_df.columns[:4]

    def find_labeled_orphans(reference: Reference) -> DataFrame:
        labels = dict(zip(reference_cols, map(literal, reference.names)))
        value_expr = to_json_object("row", reference.rule.columns)
        return orphan_rows(frames, reference).select(
            *aliased_columns(**labels, value=value_expr), "*"
        )

    def check_child_table(child: str) -> DataFrame:
        orphans_df = union_all(
            find_labeled_orphans(ref) for ref in references if ref.child == child
        )
        key_cols = model[child].primary_key or model[child].column_names
        return (
            (output_folder / "orphans")
            .write(child, orphans_df)
            .selectExpr(
                *reference_cols,
                f"{to_json_object('row', key_cols)} AS row_key",
                "value",
                "IF(size(unknown_columns) > 0, 'unknown_value', 'mismatch') AS problem",
                "array_join(unknown_columns, ',') AS unknown_columns",
            )
        )

    return union_all(
        [empty_df, *map_concurrently(spark, child_tables, check_child_table).values()]
    )


def _parse_record_tables(shop: Shop) -> dict[str, DataFrame]:
    """Parse readable feed records once and return a deduplicated DataFrame per record type."""
    fields_by_table = {
        table: (*spec.labels, *spec.values) for table, spec in feed.RECORD_TYPES.items()
    }
    field_cols = aliased_columns(
        **{
            name: feed.field_expr(name)
            for fields in fields_by_table.values()
            for name in fields
        }
    )
    records = feed.get_readable_records(shop[RAW_FEED.name]).select(
        "id_registro", *field_cols, "tabela"
    )
    records = materialize(records.distinct(), "records", ["tabela"])
    return {
        f"{RAW_FEED.name}.{table}": records.filter(f"tabela = {literal(table)}").select(
            *fields
        )
        for table, fields in fields_by_table.items()
    }
