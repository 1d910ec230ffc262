"""Test discovery on tables with known constraints, and compare estimates with exact counts."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from shopwright.operators.sketches import estimate_coverage
from shopwright.operators.stacking import ColumnSet
from shopwright.plans import analytics, discovery, integrity
from shopwright.runtime import inline_table
from shopwright.schema.legacy import EXPORTED_TABLES, LEGACY
from tests.support import to_multiset, connect_duckdb, collect_rows, read_stored_table


@pytest.fixture(params=["sample", "messy", "empty"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def parcels(spark):
    """Build a table outside the shop schema, with known constraints and a few violations."""
    random = Random(5)

    def make_parcel_row(n: int) -> tuple:
        zone = random.randrange(40)
        net = random.randrange(1, 500)
        prepaid = n % 2 == 0
        state = "??" if n == 3 else random.choice(["sent", "lost"])
        region = "elsewhere" if n == 4 else f"r{zone % 20}"
        paid = "card" if prepaid or n == 7 else None
        owed = None if prepaid else "cash"
        return (
            n,
            zone,
            region,
            state,
            -1 if n == 5 else net,
            net + random.randrange(900),
            paid,
            owed,
        )

    schema = """`parcel no.` long, zone long, region string, state string,
                net int, gross int, paid string, owed string"""
    return {"parcels": inline_table(spark, map(make_parcel_row, range(600)), schema)}


def test_suggests_known_constraints_with_violation_counts(spark, parcels):
    violations_by_rule = dict(
        collect_rows(
            discovery.suggest_constraints(spark, parcels, ["parcels"]),
            "rule",
            "violations",
        )
    )
    assert violations_by_rule == {
        **{f"`{name}` IS NOT NULL": 0 for name in parcels["parcels"].columns[:6]},
        "UNIQUE (`parcel no.`)": 0,
        "`parcel no.` > 0": 1,
        "`parcel no.` >= `zone`": sum(
            row[0] < row.zone for row in parcels["parcels"].collect()
        ),
        "`zone` BETWEEN 0 AND 39": 0,
        f"`region` IN {tuple(sorted(f'r{n}' for n in range(20)))}": 1,
        "`state` IN ('lost', 'sent')": 1,
        "`paid` IN ('card')": 0,
        "`owed` IN ('cash')": 0,
        "`net` > 0": 1,
        "`gross` > 0": 0,
        "`net` <= `gross`": 0,
        "(`paid` IS NULL) <> (`owed` IS NULL)": 1,
    }


def test_suggestions_include_normalized_model_constraints(spark, sample):
    assert {
        rule
        for (rule,) in collect_rows(
            discovery.suggest_constraints(spark, sample), "rule"
        )
    } >= {
        "UNIQUE (`produto_id`, `cliente_id`)",
        "(`percentual` IS NULL) <> (`valor_fixo` IS NULL)",
        "`status` IN ('A', 'B', 'I')",
        "`nota` BETWEEN 1 AND 5",
        "`endereco_entrega_id` IS NOT NULL",
        "`valor_desconto` >= 0",
        "`parcelas` > 0",
    }


def test_discovers_only_the_known_functional_dependency(spark, parcels):
    dependencies_df = discovery.discover_dependencies(spark, parcels, ["parcels"])
    assert collect_rows(
        dependencies_df, "determinant", "dependent", "group_count", "rows_to_fix"
    ) == [("zone", "region", 40, 1)]


def test_suggests_constraints_for_near_unique_keys_large_amounts_and_long_code_lists(
    spark, target
):
    states = [
        f"S{rank:02}" for rank in range(27) for _ in range(2 + 1200 // (rank + 1) ** 2)
    ]
    rows = [
        (
            f"user{max(n, 1)}@example.com",
            2**40 + n,
            state,
            f"town {n % 150 if n else '?'}",
            n % 150,
        )
        for n, state in enumerate(states)
    ]
    schema = "email string, amount long, uf string, town string, stock int"
    people_df = inline_table(spark, rows, schema).selectExpr(
        "*", "string(stock) AS house"
    )
    suggestions_df = discovery.suggest_constraints(
        spark, {"people": people_df}, ["people"], target=target
    )
    assert dict(
        collect_rows(suggestions_df.filter("kind != 'not_null'"), "rule", "violations")
    ) == {
        "UNIQUE (`email`)": 1,
        "UNIQUE (`amount`)": 0,
        "`amount` > 0": 0,
        "`stock` > 0": len(rows[::150]),
        f"`uf` IN {tuple(sorted(set(states)))}": 0,
        "FOREIGN KEY (`town`) REFERENCES `people_town` (code)": 1,
    }
    assert to_multiset(read_stored_table(spark, target, "people_town")) == to_multiset(
        (f"town {n}",) for n in range(150)
    )


def test_discovers_dependencies_despite_skew_or_few_duplicates(spark):
    rows = [
        (n % 95, n % 95 % 20, "XA" if n % 95 % 20 < 10 else "XB") for n in range(100)
    ]
    tables = {"places": inline_table(spark, rows, "cep int, city int, uf string")}
    dependencies_df = discovery.discover_dependencies(spark, tables, ["places"])
    shares = collect_rows(
        dependencies_df, "determinant", "dependent", "repeated_share", "majority_share"
    )
    assert sorted(shares) == [
        ("cep", "city", 0.05, 0.06),
        ("cep", "uf", 0.05, 0.55),
        ("city", "uf", 0.8, 0.55),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_postcode_determines_city_and_state_at_every_scale_factor(spark, sample, scale):
    source = Path(sample).with_name(scale)
    dependencies_df = discovery.discover_dependencies(
        spark, source, ["endereco_cliente"]
    )
    assert set(collect_rows(dependencies_df, "determinant", "dependent")) >= {
        ("cep", "cidade"),
        ("cep", "uf"),
    }


def test_empty_tables_yield_no_constraints_or_dependencies(spark, empty):
    assert discovery.suggest_constraints(spark, empty).isEmpty()
    assert discovery.discover_dependencies(spark, empty).isEmpty()


def test_extracted_catalog_matches_declared_keys(spark, sample, target):
    discovery.extract_catalog(spark, sample, target)
    catalog = json.loads((target / "catalog.json").read_text())
    assert (
        catalog["relationship_count"]
        == (target / "diagram.mmd").read_text().count("--")
        == 13
    )
    for name, declared in LEGACY.only(*EXPORTED_TABLES).items():
        extracted = catalog["tables"][name]
        assert extracted["primary_key"] == list(declared.primary_key)
        foreign_keys = [
            (key["column"], key["parent_table"]) for key in extracted["foreign_keys"]
        ]
        assert foreign_keys == [
            (key.column, key.parent) for key in declared.foreign_keys
        ]


def test_undeclared_tables_log_warning_and_match_wildcard(spark, shop, caplog):
    source = shop()
    spark.range(3).write.parquet(f"{source}/devolucao.parquet")
    assert discovery.table_row_counts(spark, source).count() == 11
    assert "devolucao" in caplog.text
    assert ("devolucao", 3, 1) in collect_rows(
        discovery.table_row_counts(spark, source, ["*"])
    )


def test_extracted_catalog_has_widths_and_ranges_and_validates_source(
    spark, parcels, target
):
    discovery.extract_catalog(spark, parcels, target, ["*"])
    columns = json.loads((target / "catalog.json").read_text())["tables"]["parcels"][
        "columns"
    ]
    assert [(c["width"], c["range"]) for c in columns[:3]] == [
        (None, None),
        (None, ["0", "39"]),
        (9, None),
    ]
    report_df = integrity.validate_model(
        spark, parcels, must_pass=True, catalog=target / "catalog.json"
    )
    assert {"width", "range", "primary_key"} <= {
        row.kind for row in report_df.collect()
    }


def fetch_non_null_values(connection, table: str, column: str) -> list:
    return [
        value
        for (value,) in connection.sql(f"SELECT {column} FROM {table}").fetchall()
        if value is not None
    ]


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_counts_are_within_tolerance(spark, any_shop):
    connection = connect_duckdb(any_shop)
    estimates = collect_rows(discovery.approx_column_distincts(spark, any_shop))
    assert len(estimates) == 68
    for table, column, non_null_count, estimate in estimates:
        values = fetch_non_null_values(connection, table, column)
        assert 0 <= estimate <= non_null_count == len(values)
        assert close(estimate, len(set(values)))


def test_approx_reference_coverage_is_within_tolerance(spark, any_shop):
    connection = connect_duckdb(any_shop)
    estimates = collect_rows(discovery.approx_reference_coverage(spark, any_shop))
    assert len(estimates) == 17 * 9
    for table, column, parent, estimate in estimates:
        values = set(fetch_non_null_values(connection, table, column))
        parent_keys = set(fetch_non_null_values(connection, parent, LEGACY[parent].id))
        assert estimate == (
            pytest.approx(len(values & parent_keys) / len(values), abs=0.05)
            if values
            else None
        )


def test_coverage_is_unaffected_by_duplicates_and_key_cardinality(spark):
    numbers_df = spark.range(600_000).selectExpr(
        "id", "id % 4 - 1 AS few", "IF(id % 2 = 0, 1, id * 4) AS many"
    )
    columns = [ColumnSet.filled("numbers", name) for name in ("few", "many", "id")]
    coverage_df = estimate_coverage(
        {"numbers": numbers_df}, columns[:2], columns[2:], sample_size=4096
    )
    assert dict(collect_rows(coverage_df, "child_column", "coverage_estimate")) == {
        "few": 0.75,
        "many": pytest.approx(0.25, abs=0.03),
    }


def test_approx_heavy_hitters_are_within_tolerance(spark, any_shop):
    connection = connect_duckdb(any_shop)
    heavy_hitters = {
        row[:3]: row[3:]
        for row in collect_rows(discovery.approx_heavy_keys(spark, any_shop))
    }
    for table, column in [
        *[
            ("pedido", "cliente_id"),
            ("item_pedido", "produto_id"),
            ("pedido_cupom", "cupom_id"),
        ],
        *[("avaliacao_produto", "cliente_id"), ("avaliacao_produto", "produto_id")],
    ]:
        counts = Counter(fetch_non_null_values(connection, table, column))
        total_count = counts.total()
        for value, frequency in counts.items():
            if (table, column, value) in heavy_hitters:
                reported_total, estimate = heavy_hitters.pop((table, column, value))
                assert reported_total == total_count
                assert abs(estimate - frequency) <= 0.005 * total_count <= frequency
            else:
                assert frequency < 0.01 * total_count
    assert not heavy_hitters


def test_approx_ticket_quantiles_are_within_tolerance(spark, any_shop):
    groups = connect_duckdb(any_shop).sql(
        """SELECT date_trunc('month', dt_pagamento)::DATE, forma_id, list(valor) FROM pagamento
           WHERE aprovado AND forma_id BETWEEN 1 AND 4 AND dt_pagamento IS NOT NULL GROUP BY ALL"""
    )
    amounts = {(month, method): values for month, method, values in groups.fetchall()}
    for month, method, count, *estimates in collect_rows(
        analytics.approx_ticket_quantiles(spark, any_shop)
    ):
        values = amounts.pop((month, method))
        assert count == len(values)
        assert estimates == sorted(estimates)
        assert set(estimates) <= set(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert sum(v <= estimate for v in values) / count >= quantile - 0.005
            assert sum(v < estimate for v in values) / count <= quantile + 0.005
    assert not amounts


def test_approx_active_customers_are_within_tolerance(spark, any_shop):
    query = """SELECT 12 * year(dt_pedido) + month(dt_pedido), cliente_id
               FROM pedido WHERE dt_pedido IS NOT NULL"""
    orders = connect_duckdb(any_shop).sql(query).fetchall()
    estimates = collect_rows(analytics.approx_active_customers(spark, any_shop))
    assert len(estimates) == len({month for month, _ in orders})
    for month_start, order_count, monthly_estimate, six_month_estimate in estimates:
        month_index = 12 * month_start.year + month_start.month
        customer_ids = [customer for month, customer in orders if month == month_index]
        assert order_count == len(customer_ids)
        assert close(monthly_estimate, len(set(customer_ids)))
        assert close(
            six_month_estimate,
            len(
                {
                    customer
                    for month, customer in orders
                    if month_index - 5 <= month <= month_index
                }
            ),
        )
