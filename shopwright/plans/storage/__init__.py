"""Load tables into cluster storage, optimize their layout for queries, and read them back."""

from shopwright.plans.storage.indexes import write_indexed_tables
from shopwright.plans.storage.layouts import (
    sales_fact_table,
    write_facts_by_order,
    write_facts_by_product,
    write_orders_by_month,
)
from shopwright.plans.storage.legacy_store import create_legacy_store

__all__ = [
    "create_legacy_store",
    "write_orders_by_month",
    "write_facts_by_order",
    "write_facts_by_product",
    "write_indexed_tables",
    "sales_fact_table",
]
