"""Tests for composite and string foreign keys as model constraints. All data is synthetic."""

from __future__ import annotations

import json
from contextlib import nullcontext
from dataclasses import replace
from random import Random

import pytest

from shopwright.operators.references import Reference, orphan_rows
from shopwright.operators.rules import find_violated_rules
from shopwright.plans import discovery, integrity
from shopwright.runtime import inline_table
from shopwright.schema.documents import (
    model_to_catalog,
    catalog_to_model,
    render_er_diagram,
)
from shopwright.schema.spec import Column, KeyReference, Model, Table
from shopwright.sources.catalogs import read_catalog
from tests.support import (
    as_if_large,
    to_multiset,
    connect_duckdb,
    patch_with_plan_check,
    collect_rows,
    read_stored_table,
)

BIN_REFERENCE = KeyReference(("site", "shelf"), "bins", ("site", "shelf"))
ARTICLE_REFERENCE = KeyReference(("article",), "articles", ("code",))
SITE = Column("site", "string")
BINS = Table("bins", (SITE, Column("shelf")), ("site", "shelf"))
ARTICLES = Table("articles", (Column("code", "string"),), ("code",))
PICKS = Table(
    "picks",
    (Column("id"), SITE, Column("shelf"), Column("article", "string")),
    ("id",),
    references=(BIN_REFERENCE, ARTICLE_REFERENCE),
)
DEPOT_MODEL = Model([BINS, ARTICLES, PICKS])


@pytest.fixture(scope="module")
def depot(spark):
    edge_cases = [
        (1, "north", 2, "A"),
        (2, "west", 1, "a"),
        (3, None, 9, None),
        (4, "east", 9, "B"),
    ]
    rows = {
        "bins": [("north", 1), ("south", 1), ("south", 2)],
        "articles": [("A",), ("B",)],
        "picks": [*edge_cases, *((n, "south", 1 + n % 2, "B") for n in range(5, 30))],
    }
    return {
        name: inline_table(spark, rows[name], table.schema)
        for name, table in DEPOT_MODEL.items()
    }


def test_references_round_trip_through_catalog_and_appear_in_er_diagram():
    catalog = json.loads(json.dumps(model_to_catalog(DEPOT_MODEL)))
    assert catalog_to_model(catalog)["picks"].references == PICKS.references
    assert catalog["relationship_count"] == 2
    assert '  bins |o--o{ picks : "site, shelf"\n' in render_er_diagram(DEPOT_MODEL)
    assert "    string article FK\n" in render_er_diagram(DEPOT_MODEL)


def test_references_are_updated_on_drop_and_rename():
    assert DEPOT_MODEL.without("bins")["picks"].references == (ARTICLE_REFERENCE,)
    renamed = PICKS.renamed({"bins": "places"}, {"site": "depot"})
    assert renamed.references[0] == KeyReference(
        ("depot", "shelf"), "places", ("site", "shelf")
    )


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        ((("site",), "bins", ("site", "shelf")), "one to one"),
        ((("site", "article"), "bins", ("site", "site")), "one to one"),
        (((), "bins", ()), "one to one"),
        ((("aisle",), "bins", ("site",)), "unknown columns"),
        ((("site",), "sites", ("site",)), "unknown tables"),
        ((("site",), "bins", ("shelf",)), "no string column shelf"),
    ],
)
def test_invalid_reference_is_rejected(rule, complaint):
    with pytest.raises(ValueError, match=complaint):
        Model([BINS, replace(PICKS, references=(KeyReference(*rule),))])


def test_validation_counts_orphans_when_all_other_rules_pass(depot):
    assert sorted(collect_rows(find_violated_rules(depot, DEPOT_MODEL))) == [
        ("picks", "reference", "article -> articles(code)", 1),
        ("picks", "reference", "site,shelf -> bins(site,shelf)", 3),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_orphan_rows_match_brute_force(spark, large):
    rng = Random(3)

    def generate_rows(count: int, upper_bound: int) -> list[tuple]:
        return [
            tuple(rng.choices([None, *range(upper_bound)], k=2)) for _ in range(count)
        ]

    parents = generate_rows(20, 6)
    children = generate_rows(200, 8) + [(7, 0)] * 100
    tables = {
        "parents": inline_table(spark, parents, "x bigint, y bigint"),
        "children": inline_table(spark, children, "row bigint, `a.b` bigint"),
    }
    expected = [
        (
            *row,
            ",".join(
                name
                for i, name in enumerate(("row", "a.b"))
                if row[i] not in parent_values[i]
            ),
        )
        for parent_values in [list(zip(*parents))]
        for row in children
        if None not in row and row not in parents
    ]
    with as_if_large(spark) if large else nullcontext():
        orphans = orphan_rows(
            tables, Reference("children", "parents", (("row", "x"), ("a.b", "y")))
        )
        assert to_multiset(
            orphans.selectExpr("row.*", "array_join(unknown_columns, ',')")
        ) == to_multiset(expected)
    assert {row[-1] for row in expected} == {"", "row", "a.b", "row,a.b"}


def test_discovered_references_distinguish_mismatches_from_unknown_values(
    spark, depot, target
):
    violations = discovery.check_references(spark, depot, target, tables=["*"])
    assert sorted(
        collect_rows(violations, "row_key", "value", "problem", "unknown_columns")
    ) == [
        ('{"id":1}', '{"site":"north","shelf":2}', "mismatch", ""),
        ('{"id":2}', '{"article":"a"}', "unknown_value", "article"),
        ('{"id":2}', '{"site":"west","shelf":1}', "unknown_value", "site"),
        ('{"id":4}', '{"site":"east","shelf":9}', "unknown_value", "site,shelf"),
    ]
    catalog_path = target / "catalog.json"
    assert set(read_catalog(spark, catalog_path)["picks"].references) == {
        BIN_REFERENCE,
        ARTICLE_REFERENCE,
    }
    assert (4, "east", 9, "B") in collect_rows(
        read_stored_table(spark, target, "orphans/picks"), "row.*"
    )

    valid_tables = depot | {"picks": depot["picks"].filter("id > 4")}
    assert discovery.check_references(
        spark, valid_tables, target, catalog_path
    ).isEmpty()
    assert read_stored_table(spark, target, "orphans/picks").isEmpty()


def test_discovers_and_checks_composite_reference_from_order_to_customer_address(
    spark, sample
):
    with patch_with_plan_check("parquet"):
        violations = discovery.check_references(spark, sample)
    expected = connect_duckdb(sample).sql(
        """SELECT 'pedido', 'cliente_id,id_endereco', '{"id_pedido":' || id_pedido || '}',
                  if(cliente_id IN (SELECT cliente_id FROM endereco_cliente)
                     AND endereco_entrega_id IN (SELECT id_endereco FROM endereco_cliente),
                     'mismatch', 'unknown_value')
           FROM pedido ANTI JOIN endereco_cliente AS address
                ON address.cliente_id = pedido.cliente_id AND id_endereco = endereco_entrega_id
           WHERE endereco_entrega_id IS NOT NULL"""
    )
    columns = "child_table", "parent_columns", "row_key", "problem"
    assert (
        to_multiset(violations.select(*columns))
        == to_multiset(expected.fetchall())
        != to_multiset([])
    )


def test_empty_tables_have_no_orphans(spark, depot):
    empty_tables = {name: df.limit(0) for name, df in depot.items()}
    assert discovery.check_references(spark, empty_tables, tables=["*"]).isEmpty()


def test_third_normal_form_decomposition_validates_against_its_catalog(spark, target):
    rows = [(n, f"s{n % 3}", n % 4, (n % 3 + n % 4) // 3) for n in range(48)]
    picks = inline_table(
        spark, rows, "id bigint, site string, shelf bigint, zone bigint"
    )
    discovery.synthesize_third_normal_form(spark, {"picks": picks}, target, ["*"])
    split_dir = target / "split" / "picks"
    model = read_catalog(spark, split_dir / "catalog.json")
    assert model["picks_1"].references == (replace(BIN_REFERENCE, parent="picks_2"),)
    integrity.validate_model(
        spark, split_dir, must_pass=True, catalog=split_dir / "catalog.json"
    )

    tables = {name: read_stored_table(spark, split_dir, name) for name in model}
    tables["picks_2"] = tables["picks_2"].filter("site != 's0' OR shelf != 0")
    assert collect_rows(find_violated_rules(tables, model), "kind", "violations") == [
        ("reference", 4)
    ]
