"""Infer a catalog of undocumented tables from their data files alone."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopwright.operators.dependencies import count_duplicates, find_unique_sets
from shopwright.operators.inclusion import KeyUsage
from shopwright.operators.profiling import collect_column_stats
from shopwright.operators.references import Reference, find_inclusions
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    get_spark_session,
    single_columns,
)
from shopwright.plans.discovery.relationships import (
    MIN_COVERAGE_PCT,
    matches_parent_name,
)
from shopwright.runtime import inline_table, run_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.schema.spec import Column, ForeignKey, Model, Table
from shopwright.sources.catalogs import write_catalog
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_matching_tables

_COLUMNS_SCHEMA = """table_name string, column_name string, position int, data_type string,
              has_nulls boolean, is_unique boolean, in_primary_key boolean, parent_table string"""


def extract_catalog(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
    references: bool = False,
) -> DataFrame:
    """Infer the columns, keys and relationships of tables, and return one row per column.

    Writes the model, including column widths and ranges, to ``catalog.json`` and a Mermaid diagram
    to ``diagram.mmd``. If ``references`` is true, both also include composite and string-based
    references.
    """
    output_folder = prepare_output_folder(spark, target, "catalog", source)
    frames = open_matching_tables(spark, source, tables)
    model = infer_model(frames)
    write_catalog(
        output_folder, with_references(model, frames) if references else model
    )
    rows = [
        (
            *(table.name, column.name, position, column.type),
            not column.required,
            (column.name,) in table.unique,
            column.name in table.primary_key,
            next(
                (fk.parent for fk in table.foreign_keys if fk.column == column.name),
                None,
            ),
        )
        for table in model.values()
        for position, column in enumerate(table.columns, start=1)
    ]
    return output_folder.write_summary(
        "columns", inline_table(spark, rows, _COLUMNS_SCHEMA)
    )


def infer_model(frames: Tables, need_values: bool = False) -> Model:
    """Infer a model from the data that can be edited manually or used for validation.

    The primary key is the first column if it is unique and non-null, otherwise the first two if
    they qualify together. String columns use their maximum length as the width, and non-key numeric
    columns use their min and max as the range. A column with no values trivially satisfies any
    constraint; set ``need_values`` to infer no constraints for such columns.
    """
    column_stats, unique_sets = run_concurrently(
        get_spark_session(frames),
        lambda: collect_column_stats(frames),
        lambda: find_unique_sets(frames, single_columns(frames, with_nulls=False)),
    )
    non_null_cols = {
        column for column, stats in column_stats.items() if not stats.nulls
    }
    unique_cols = {(column.table, column.name) for column in unique_sets}
    if need_values:
        empty_cols = {
            column for column, stats in column_stats.items() if not stats.filled
        }
        non_null_cols, unique_cols = (
            non_null_cols - empty_cols,
            unique_cols - empty_cols,
        )
    id_cols = dict(
        {(name, df.columns[0]) for name, df in frames.items()}
        & non_null_cols
        & unique_cols
    )
    composite_keys, fk_parents = run_concurrently(
        get_spark_session(frames),
        lambda: _infer_two_column_keys(frames, non_null_cols, id_cols),
        lambda: _infer_foreign_keys(frames, id_cols),
    )

    def build_table(name: str, dtypes: dict[str, str]) -> Table:
        primary_key = (
            (id_cols[name],) if name in id_cols else composite_keys.get(name, ())
        )

        def build_column(column_name: str) -> Column:
            qualified_col = name, column_name
            stats = column_stats[qualified_col]
            has_bounds = (
                all(stats.bounds)
                and column_name not in primary_key
                and qualified_col not in fk_parents
            )
            bounds = tuple(map(Decimal, stats.bounds)) if has_bounds else None
            required = qualified_col in non_null_cols
            return Column(
                column_name, dtypes[column_name], stats.width, required, bounds=bounds
            )

        return Table(
            name,
            tuple(map(build_column, dtypes)),
            primary_key=primary_key,
            unique=tuple((c,) for c in dtypes if (name, c) in unique_cols),
            foreign_keys=tuple(
                ForeignKey(c, fk_parents[name, c])
                for c in dtypes
                if (name, c) in fk_parents
            ),
        )

    return Model(build_table(name, dict(df.dtypes)) for name, df in frames.items())


def with_references(
    model: Model, frames: Tables, max_orphan_share: float = 0.2
) -> Model:
    """Return the model with composite and string references that hold within ``max_orphan_share``.

    Sequential ID ranges overlap by chance, so two ID columns are paired only if they have the same
    name or the model shows that they hold IDs of the same table. String columns are paired if they
    have the same name or the parent column is unique. A reference that is a subset of a wider one
    is kept only if nulls could exclude some of its rows from the wider check.
    """

    def get_id_source_tables(table: Table, column: str) -> set[str]:
        parents = {fk.parent for fk in table.foreign_keys if fk.column == column}
        return parents | ({table.name} if table.primary_key == (column,) else set())

    def is_candidate_pair(reference: Reference) -> bool:
        child, parent, ((child_col, parent_col),) = (
            model[reference.child],
            model[reference.parent],
            reference.links,
        )
        if child[child_col].type == "string":
            return child_col == parent_col or (parent_col,) in parent.unique
        child_sources = get_id_source_tables(child, child_col)
        parent_sources = get_id_source_tables(parent, parent_col)
        return (
            bool(child_sources & parent_sources)
            if child_sources and parent_sources
            else child_col == parent_col
        )

    def is_single_id_reference(reference: Reference) -> bool:
        return [
            model[reference.child][child_col].type for child_col, _ in reference.links
        ] == ["bigint"]

    def implies(wide: Reference, narrow: Reference) -> bool:
        extra_cols = {child_col for child_col, _ in set(wide.links) - set(narrow.links)}
        return (
            (wide.child, wide.parent) == (narrow.child, narrow.parent)
            and set(narrow.links) < set(wide.links)
            and extra_cols <= set(model[wide.child].required)
        )

    inclusions = find_inclusions(frames, frames, max_orphan_share, is_candidate_pair)
    candidates = [
        inc.reference
        for inc in inclusions
        if inc.to_key and not is_single_id_reference(inc.reference)
    ]
    non_redundant = [
        narrow
        for narrow in candidates
        if not any(implies(wide, narrow) for wide in candidates)
    ]
    return Model(
        replace(
            table,
            references=tuple(ref.rule for ref in non_redundant if ref.child == name),
        )
        for name, table in model.items()
    )


def _infer_two_column_keys(
    frames: Tables, non_null_cols: set[tuple], id_cols: Mapping[str, str]
) -> dict[str, tuple]:
    candidates = {
        name: tuple(df.columns[:2])
        for name, df in frames.items()
        if name not in id_cols
        and all((name, column) in non_null_cols for column in df.columns[:2])
    }
    duplicate_counts = count_duplicates(
        frames, [ColumnSet(*candidate) for candidate in candidates.items()]
    )
    return {
        row.table_name: candidates[row.table_name]
        for row in duplicate_counts.collect()
        if not row.surplus_rows
    }


def _infer_foreign_keys(
    frames: Tables, id_cols: Mapping[str, str]
) -> dict[tuple[str, str], str]:
    """Map bigint columns to their parent tables using name matching and key coverage.

    Coverage is measured in rows. The parent with the highest coverage is used; ties break by name.
    """
    candidates_by_key = defaultdict(list)
    for column in single_columns(frames, ["bigint"], with_nulls=False):
        for parent, key in sorted(id_cols.items()):
            if id_cols.get(column.table) != column.name and matches_parent_name(
                column.name, parent, key
            ):
                candidates_by_key[ColumnSet.filled(parent, key)].append(column)

    coverage = KeyUsage(frames, candidates_by_key).summary(
        filled="sum(rows)", held="sum(IF(key_rows > 0, rows, 0))"
    )
    matches = coverage.filter(
        f"NOT is_key AND 100 * held >= {MIN_COVERAGE_PCT} * filled"
    ).collect()
    parents: dict[tuple[str, str], str] = {}
    for row in sorted(matches, key=lambda row: (-row.held, row.key_table)):
        parents.setdefault((row.table_name, row.column_name), row.key_table)
    return parents
