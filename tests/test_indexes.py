"""Test ranking, Hilbert curve indexing, and lookups on Hilbert-clustered tables."""

from __future__ import annotations

from bisect import bisect_right
from datetime import date
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest

from shopwright.operators.clustering import cluster_by_hilbert_curve, with_hilbert_index
from shopwright.operators.ranks import with_rank
from shopwright.plans import storage
from shopwright.plans.storage.indexes import (
    INDEXED_COLUMNS,
    Between,
    look_up,
    lookup_by_values,
    search,
)
from shopwright.runtime import inline_table
from tests.support import (
    as_if_large,
    to_multiset,
    connect_duckdb,
    collect_rows,
    count_input_rows,
    read_stored_table,
)


@pytest.fixture(scope="module")
def indexed(spark, sample, tmp_path_factory):
    """Index the largest sample and return its path, the index directory, and per-column stats."""
    source = str(Path(sample).with_name("sf0.1"))
    index_dir = tmp_path_factory.mktemp("indexed")
    report = collect_rows(storage.write_indexed_tables(spark, source, index_dir))
    return (
        source,
        index_dir,
        {f"{table}.{column}": stats for table, column, *stats in report},
    )


@pytest.mark.parametrize("cuts", [[], [4], [0, 3, 4, 8], [1, 2, 3, 5, 6, 7, 9]])
def test_rank_counts_boundaries_at_or_below_value(spark, cuts):
    ranked_df = with_rank(
        spark.range(-2, 11), "nullif(id, 10)", list(map(str, cuts)), "rank"
    )
    assert collect_rows(ranked_df) == [
        (n, bisect_right(cuts, n) * (n < 10)) for n in range(-2, 11)
    ]


@pytest.mark.parametrize(("width", "bits"), [(2, 5), (3, 4), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_point_once_in_unit_steps(spark, width, bits):
    axes = [f"shiftright(id, {axis * bits}) % {1 << bits}" for axis in range(width)]
    indexed_df = with_hilbert_index(spark.range(1 << width * bits), axes, bits, "place")
    curve_points = sorted(
        collect_rows(indexed_df.selectExpr("place", f"array({', '.join(axes)})"))
    )
    assert [index for index, _ in curve_points] == list(range(1 << width * bits))
    step_distances = {
        sum(abs(x - y) for x, y in zip(a, b))
        for (_, a), (_, b) in pairwise(curve_points)
    }
    assert step_distances == {1}


def test_clustering_spreads_skewed_keys_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id % 2 = 0, 7, id) AS a", "a % 13 AS b"
    )
    partition_ids_df = cluster_by_hilbert_curve(
        skewed_df, ["a", "b"], 9000, 16, 8
    ).selectExpr("spark_partition_id()")
    assert max(to_multiset(partition_ids_df).values()) < 9000 / 4


@pytest.mark.parametrize("path", INDEXED_COLUMNS)
def test_index_stats_match_source_data_and_parquet_metadata(indexed, path):
    source, index_dir, column_stats = indexed
    table, column = path.split(".")
    cast_type = "TIMESTAMP::DATE" if column == "dt_pedido" else "BIGINT"
    expected = connect_duckdb(source).sql(
        f"""WITH counts (value, n) AS (SELECT {column}::{cast_type}, count(*) FROM {table} GROUP BY 1),
            blocks AS MATERIALIZED (FROM parquet_metadata('{index_dir}/{table}.parquet/*.parquet')
                                    WHERE path_in_schema = '{column}')
            SELECT sum(n), sum(if(value IS NULL, n, 0)), count(value), max(if(value IS NULL, 0, n)),
                   (SELECT sum(row_group_num_rows) FROM counts, blocks
                    WHERE value BETWEEN stats_min_value::{cast_type} AND stats_max_value::{cast_type})
                   / sum(n) / count(value)
            FROM counts"""
    )
    assert column_stats[path] == pytest.approx(expected.fetchall()[0], rel=1e-9)
    assert 0 < column_stats[path][-1] < 0.35


@pytest.mark.parametrize("column", ["cliente_id", "dt_pedido", "status_id"])
def test_lookup_on_each_indexed_column_scans_a_fraction_of_orders(
    spark, indexed, column
):
    source, index_dir, column_stats = indexed
    cancelled_df = (
        read_stored_table(spark, source, "pedido")
        .filter("status_id = 6")
        .dropna(subset="dt_pedido")
    )
    value = cancelled_df.withColumn(
        "dt_pedido", cancelled_df.dt_pedido.cast("date")
    ).first()[column]
    result_df = look_up(spark, index_dir, "pedido", column, value)
    assert (
        count_input_rows(spark, result_df.collect)
        < 0.5 * column_stats["pedido.status_id"][0]
    )
    predicate = f"{column}::DATE = ?" if column == "dt_pedido" else f"{column} = ?"
    expected = (
        connect_duckdb(source)
        .execute(f"FROM pedido WHERE {predicate}", [value])
        .fetchall()
    )
    assert to_multiset(result_df) == to_multiset(expected) != to_multiset([])


def test_out_of_range_lookup_prunes_all_files(spark, indexed):
    result_df = look_up(spark, indexed[1], "produto", "categoria_id", -1)
    assert (
        result_df.isEmpty()
        and not result_df.inputFiles()
        and "sku" in result_df.columns
    )


def test_each_additional_indexed_predicate_prunes_more_files(spark, indexed):
    source, index_dir, _ = indexed
    predicates = [
        ("dt_pedido", Between(date(2025, 1, 1), date(2025, 3, 31))),
        ("status_id", [1, Between(low=6)]),
        ("cliente_id", Between(high=3000)),
        ("valor_frete", Between(10, 20)),
    ]
    result_dfs = [
        search(spark, index_dir, "pedido", dict(predicates[:count]))
        for count in range(5)
    ]
    file_counts = [len(df.inputFiles()) for df in result_dfs]
    assert (
        file_counts[0]
        > file_counts[1]
        > file_counts[2]
        > file_counts[3]
        == file_counts[4]
        and file_counts[3] < file_counts[0] / 8
    )
    expected = connect_duckdb(source).sql(
        """FROM pedido WHERE dt_pedido >= '2025-01-01' AND dt_pedido < '2025-04-01'
           AND (status_id = 1 OR status_id >= 6) AND cliente_id <= 3000
           AND valor_frete BETWEEN 10 AND 20"""
    )
    assert (
        to_multiset(result_dfs[-1])
        == to_multiset(expected.fetchall())
        != to_multiset([])
    )


@pytest.mark.parametrize("condition", [None, [], Between(5, 4)])
def test_null_and_empty_predicates_match_no_rows(spark, indexed, condition):
    assert search(spark, indexed[1], "produto", {"categoria_id": condition}).isEmpty()


def test_lookup_by_values_reads_exactly_the_files_with_matching_ranges(spark, indexed):
    source, index_dir, _ = indexed
    range_columns = "file", "low.pedido_id", "high.pedido_id"
    file_ranges = sorted(
        collect_rows(
            read_stored_table(spark, index_dir, "file_ranges/item_pedido"),
            *range_columns,
        )
    )
    order_ids = [file_ranges[3][1], file_ranges[5][2], file_ranges[5][2], -7]
    lookup_keys_df = inline_table(
        spark, [(order_id,) for order_id in (*order_ids, None)], "id bigint"
    )
    with as_if_large(spark):
        result_df = lookup_by_values(
            spark, index_dir, "item_pedido", "pedido_id", lookup_keys_df
        )
        expected = connect_duckdb(source).sql(
            f"FROM item_pedido WHERE pedido_id IN {tuple(order_ids)}"
        )
        assert (
            to_multiset(result_df)
            == to_multiset(expected.fetchall())
            != to_multiset([])
        )
    scanned_files = {
        Path(path).name for path in result_df.inputFiles() if "item_pedido" in path
    }
    assert scanned_files == {
        name
        for name, low, high in file_ranges
        if any(low <= n <= high for n in order_ids)
    }
    assert len(scanned_files) < len(file_ranges)


def test_scattered_id_columns_have_bloom_filters(indexed):
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata('{indexed[1]}/pedido.parquet/*.parquet')"
    )
    assert column_chunks.filter(
        "path_in_schema = 'cliente_id' AND bloom_filter_length > 0"
    ).fetchall()


def test_rerun_overwrites_tables_and_preserves_source_rows(spark, messy, empty, target):
    index_columns = [
        "produto.sku",
        "produto.preco_venda",
        "produto.dt_cadastro",
        "produto.ativo",
    ]
    report_df = storage.write_indexed_tables(spark, empty, target, index_columns)
    assert {row[2:] for row in collect_rows(report_df)} == {(0, 0, 0, 0, None)}
    report_df = storage.write_indexed_tables(spark, messy, target, index_columns)
    assert set(collect_rows(report_df, "row_count", "read_share")) == {(60, 1)}
    assert to_multiset(read_stored_table(spark, target, "produto")) == to_multiset(
        read_stored_table(spark, messy, "produto")
    )
