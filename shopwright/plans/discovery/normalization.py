"""A verdict on the model's normal form, and the split of the tables that fail it."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import quote
from shopwright.operators.lattice import TableStructure, infer_table_structure
from shopwright.operators.normal_forms import (
    classify_dependency,
    normal_form,
    join_decomposition,
    is_lossless_join,
    build_decomposed_model,
    synthesize_3nf,
)
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.runtime import inline_table, map_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.catalogs import write_catalog
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.shop import Source, open_matching_tables

_FINDINGS_SCHEMA = """table_name string, column_names string, dependent string, repeats bigint,
               kind string, normal_form int"""


def synthesize_third_normal_form(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
    min_repeat_share: float = 0.05,
) -> DataFrame:
    """Judge each table's normal form from its rows, and split those that fall short of the third.

    Lists every minimal key, and every minimal dependency whose determinant repeats in at least
    ``min_repeat_share`` of the rows; with fewer it would hold by chance. Null equals null, and
    equal rows count once. A dependency is allowed if its dependent is part of a key. Any other is
    partial if its determinant is, which leaves the table in first normal form, or else transitive,
    which leaves it in second.

    A failing table is written as ``split/<table>/<table>_<number>``, and the job fails unless those
    tables join to exactly its rows. ``verdict.json`` has the normal form of the model and of each
    table, and the columns and keys of the split ones. A rerun replaces the tables that it writes;
    go by the verdict, since it leaves alone any that an earlier split needed beyond those.

    Each split has a ``catalog.json`` and a diagram of its keys and of the references between its
    tables, so that ``validate_model`` can hold them to those rules from then on.
    """
    frames = open_matching_tables(spark, source, tables)
    out = prepare_output_folder(spark, target, "third-normal-form", source)
    found = map_concurrently(
        spark,
        frames,
        lambda name: infer_table_structure(frames[name], min_repeat_share),
    )
    findings = (
        row
        for name, structure in found.items()
        for row in _generate_findings(name, structure)
    )
    report = out.write_summary(
        "findings", inline_table(spark, findings, _FINDINGS_SCHEMA)
    )

    def judge(name: str) -> dict:
        form = normal_form(found[name])
        parts = (
            _split(out / "split" / name, name, frames[name], found[name])
            if form < 3
            else {}
        )
        return {"normal_form": form, "keys": found[name].keys, "split_into": parts}

    verdicts = map_concurrently(spark, frames, judge)
    lowest = min(verdict["normal_form"] for verdict in verdicts.values())
    document = {"normal_form": lowest, "tables": verdicts}
    out.write_text("verdict.json", json.dumps(document, indent=2, ensure_ascii=False))
    return report


def _generate_findings(table: str, structure: TableStructure) -> Iterator[tuple]:
    form = normal_form(structure)
    for key in structure.keys:
        yield table, ",".join(key), None, 0, "key", form
    for found in structure.dependencies:
        kind = classify_dependency(found, structure.keys)
        yield table, ",".join(
            found.determinant
        ), found.dependent, found.repeats, kind, form


def _split(
    folder: Folder, table: str, rows: DataFrame, structure: TableStructure
) -> dict[str, dict]:
    parts = {
        f"{table}_{number}": part
        for number, part in enumerate(synthesize_3nf(structure), 1)
    }

    def write(name: str) -> DataFrame:
        return folder.write(
            name, rows.select(*map(quote, parts[name].columns)).distinct()
        )

    written = map_concurrently(folder.spark, parts, write)
    if not is_lossless_join(
        join_decomposition(list(written.values()), structure), rows
    ):
        raise ValidationFailed(f"the tables in {folder.path} do not restore {table}")
    write_catalog(folder, build_decomposed_model(parts, dict(rows.dtypes)))
    return {name: part._asdict() for name, part in parts.items()}
