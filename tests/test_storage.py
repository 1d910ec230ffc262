from __future__ import annotations
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from shopwright.plans import storage
from shopwright.plans.storage.layouts import join_to_orders
from shopwright.schema.legacy import ORDERS
from shopwright.sources.shop import SchemaMismatch
from tests.support import (
    as_if_large,
    to_multiset,
    executed_plan,
    collect_rows,
    count_input_rows,
    settings,
    read_stored_table,
    table,
)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"pedido_id": [1]}, "cupom_id should be bigint but is missing"),
        ({"pedido_id": ["1"], "cupom_id": [1]}, "is string"),
    ],
)
def test_legacy_store_raises_on_schema_mismatch_before_writing(
    spark, shop, target, columns, complaint
):
    source = shop()
    pq.write_table(pa.table(columns), f"{source}/pedido_cupom.parquet")
    with pytest.raises(SchemaMismatch, match=complaint):
        storage.create_legacy_store(spark, source, target)
    assert not target.exists()


def test_legacy_store_is_idempotent_and_matches_export(spark, messy, tmp_path):
    target = tmp_path / "a folder with spaces"
    first_result = to_multiset(
        storage.create_legacy_store(spark, messy, target, namespace="old_shop")
    )
    assert spark.table("old_shop.forma_pagamento").count() == 4
    assert (
        to_multiset(
            storage.create_legacy_store(spark, messy, target, namespace="old_shop")
        )
        == first_result
    )
    assert spark.table("old_shop.forma_pagamento").count() == 4
    assert to_multiset(spark.table("old_shop.pedido")) == to_multiset(
        read_stored_table(spark, messy, "pedido")
    )


def test_monthly_partitions_are_sorted_pruned_and_overwritten_individually(
    spark, messy, shop, target
):
    initial_counts = dict(
        collect_rows(
            storage.write_orders_by_month(spark, messy, target), "month", "order_count"
        )
    )
    orders_df = read_stored_table(spark, target, "pedido")
    assert to_multiset(orders_df.drop("month")) == to_multiset(
        read_stored_table(spark, messy, "pedido")
    )
    assert "PartitionFilters: [isnotnull(month" in executed_plan(
        orders_df.filter("month = DATE '2024-02-01'")
    )
    files = set(target.rglob("part-*.parquet"))
    for file in files:
        customer_ids = pq.ParquetFile(file).read()["cliente_id"].to_pylist()
        assert customer_ids == sorted(customer_ids)

    corrected_source = shop(
        pedido=table("id_pedido dt_pedido", (1, "2024-02-10"), (2, "2024-03-10"))
    )
    updated_counts_df = storage.write_orders_by_month(
        spark, corrected_source, target, only_month=date(2024, 2, 15)
    )
    assert dict(
        collect_rows(updated_counts_df, "month", "order_count")
    ) == initial_counts | {date(2024, 2, 1): 1}
    assert {file.parent.name for file in files if not file.exists()} == {
        "month=2024-02-01"
    }


def test_bucketed_facts_support_shuffle_free_join_and_bucket_pruning(
    spark, messy, empty, target
):
    storage.write_facts_by_order(spark, empty, target, namespace="by_order", buckets=3)
    storage.write_facts_by_order(spark, messy, target, namespace="by_order")
    assert to_multiset(spark.table("by_order.item_pedido")) == to_multiset(
        read_stored_table(spark, messy, "item_pedido")
    )
    with as_if_large(spark):
        joined_df = spark.sql(
            "SELECT * FROM by_order.pedido JOIN by_order.item_pedido ON pedido_id = id_pedido"
        )
        assert "Exchange" not in executed_plan(joined_df)
        assert (
            executed_plan(joined_df.filter("id_pedido = 5")).count(
                "SelectedBucketsCount: 1 out of 8"
            )
            == 2
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_split_across_tasks_without_shuffle(
    spark, shop, target, how
):
    order_lines = ((n, n // 3 % 310 if n % 3 else 7) for n in range(30_000))
    source = shop(
        pedido=table("id_pedido", *((n,) for n in range(300))),
        item_pedido=table("id_item pedido_id", *order_lines),
    )
    tables = {
        name: read_stored_table(spark, source, name)
        for name in ("pedido", "item_pedido", "pagamento")
    }
    expected_df = tables["item_pedido"].join(
        tables["pedido"], expr("pedido_id = id_pedido"), how
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with as_if_large(spark), settings(spark, small_partition_conf):
        tables["item_pedido"] = tables["item_pedido"].repartition(8, "id_item")
        storage.write_facts_by_order(spark, tables, target, namespace=f"huge_{how}")
        joined_df = join_to_orders(spark, f"huge_{how}", "item_pedido", how)
        assert "Exchange hashpartitioning" not in executed_plan(joined_df)
        rows_per_partition = to_multiset(joined_df.select(spark_partition_id()))
        assert join_to_orders(spark, f"huge_{how}", "pagamento", how).isEmpty()
    assert to_multiset(joined_df) == to_multiset(expected_df)
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 6


def test_product_lookup_scans_fraction_of_each_table(spark, sample, empty, target):
    storage.write_facts_by_product(spark, empty, target)
    totals_df = storage.write_facts_by_product(spark, sample, target)
    product_id = totals_df.filter("line_count BETWEEN 1 AND 50").first().product_id
    for name in ("item_pedido", "avaliacao_produto", "estoque_produto"):
        written_df = read_stored_table(spark, target, name)
        assert to_multiset(written_df) == to_multiset(
            read_stored_table(spark, sample, name)
        )
        product_df = written_df.filter(f"produto_id = {product_id}")
        assert count_input_rows(spark, product_df.collect) < written_df.count() / 3


def test_rejects_bucket_count_above_spark_limit(spark, empty):
    with pytest.raises(ValueError, match="buckets"):
        storage.write_facts_by_order(spark, empty, buckets=100_001)


def test_rerun_overwrites_sales_fact_table(spark, messy, shop, target):
    storage.sales_fact_table(spark, messy, target)
    single_line_source = shop(
        pedido=table("id_pedido dt_pedido", (1, "2020-01-02")),
        item_pedido=table("id_item", (1,)),
    )
    assert storage.sales_fact_table(spark, single_line_source, target).count() == 1
    assert [folder.name for folder in target.glob("sales.parquet/month=*")] == [
        "month=2020-01-01"
    ]


def write_raw_dump(folder: Path, text: str) -> Path:
    (folder / "dump").mkdir()
    (folder / "dump" / "part.csv").write_text(text)
    return folder / "dump"


def make_sparse_categories_df(spark):
    key_expr = "CASE id WHEN 0 THEN -9223372036854775807 WHEN 1 THEN 9223372036854775807 ELSE id END"
    return spark.range(45_000).selectExpr(
        f"{key_expr} AS cat_id", "'' AS cat_nome", "bigint(NULL) AS cat_pai"
    )
