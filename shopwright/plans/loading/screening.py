"""Validate raw records before anything is written to the store.

Records are parsed into columns once. Every step that needs a shuffle then uses only their ids and
labels, which avoids shuffling the wide rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.functions.sql import (
    all_set,
    is_in,
    matching_labels,
    literal,
    aliased_columns,
    unpivot,
)
from shopwright.operators.frames import union_all
from shopwright.operators.partitioning import choose_partition_count, summarize_by
from shopwright.operators.pruning import apply_bloom_filter
from shopwright.operators.skew import is_broadcastable, lookup
from shopwright.plans.loading.labels import LABEL_COLUMNS
from shopwright.schema.legacy import LEGACY
from shopwright.sources import feed
from shopwright.sources.shop import Shop

_RECORD_COLUMNS = ("id_registro", "lote_id", "tabela")
_LABEL_KEY = ["field", "text", "number"]
_BATCH_LABEL_KEY = ["lote_id", *_LABEL_KEY]
# Validation uses one row for the record itself and up to three for its identifiers.
_ROWS_PER_RECORD = 4

# The record type for which each field is a unique key rather than a reference to another row.
_OWNER_TABLE_BY_FIELD = {
    "email": "tb_cliente",
    "cpf": "tb_cliente",
    "pedido_id": "pedido",
}

# The output column for the stored id that each label resolves to.
_ID_COLUMNS = {
    "email": "cliente_id",
    "sku": "produto_id",
    "codigo": "cupom_id",
    "status": "status_id",
    "forma": "forma_id",
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse feed records into a typed column per field, with record-level errors in ``flaws``.

    Errors cover unreadable records, missing required values, and type or check violations.
    Once the rows are written, ``copy`` distinguishes duplicates of the same record.
    """
    columns = aliased_columns(
        copy="monotonically_increasing_id()",
        flaws=feed.error_messages_expr(),
        **feed.field_columns(),
    )
    return feed.parse_feed(records).select(*records.columns, *columns)


def validate_records(
    parsed: DataFrame, stored: Shop, journalled: DataFrame | None = None
) -> DataFrame:
    """Return each parsed record's ``faulty`` flag, ``conflicts``, and its labels' stored ids.

    A conflict is either a reference to a label or order that is neither stored nor created in the
    same batch, or a unique key that is already stored or used by an earlier record. Earlier records
    count whether or not they were loaded, and include those ``journalled`` by past loads.
    ``created_by`` is the record in the same batch that creates the customer. Duplicates of a record
    count once, and ``copy`` identifies one of them.
    """
    identifiers = _extract_identifiers(parsed)
    own_keys = identifiers.filter("own")
    known_keys = [_stored_labels(stored, field) for field in LABEL_COLUMNS]
    if journalled is not None:
        key_owners = journalled.filter(
            is_in("tabela", set(_OWNER_TABLE_BY_FIELD.values()))
        )
        known_keys.append(_extract_identifiers(key_owners).filter("own"))
    known_keys = union_all(known_keys)
    if not is_broadcastable(known_keys):
        known_keys = apply_bloom_filter(known_keys, identifiers.select(*_LABEL_KEY))
    key_lookup = (
        union_all([known_keys, own_keys])
        .groupBy(*_LABEL_KEY)
        .agg(
            *aliased_columns(stored_id="min(stored_id)", first_claim="min(id_registro)")
        )
    )
    batch_keys = own_keys.groupBy(*_BATCH_LABEL_KEY).agg(
        *aliased_columns(batch_claim="min(id_registro)")
    )
    estimated_rows = _ROWS_PER_RECORD * parsed.count()
    partitions = choose_partition_count(parsed.sparkSession, estimated_rows)
    joined = lookup(
        identifiers, key_lookup, _LABEL_KEY, spread_by="copy", partitions=partitions
    )
    joined = lookup(
        joined,
        batch_keys,
        _BATCH_LABEL_KEY,
        spread_by="copy",
        keys_from=identifiers,
        partitions=partitions,
    )

    taken = "own AND (stored_id IS NOT NULL OR first_claim < id_registro)"
    unknown = "NOT own AND stored_id IS NULL AND batch_claim IS NULL"
    conflicts = {
        f"{f}: taken": f"bool_or(field = '{f}' AND {taken})"
        for f in _OWNER_TABLE_BY_FIELD
    }
    conflicts |= {
        f"{f}: unknown": f"bool_or(field = '{f}' AND {unknown})" for f in LABEL_COLUMNS
    }
    id_exprs = {
        name: f"max(IF(field = '{f}', stored_id, NULL))"
        for f, name in _ID_COLUMNS.items()
    }
    aggregations = aliased_columns(
        copy="min(copy)",
        faulty=f"bool_or(coalesce(flawed, {taken} OR {unknown}))",
        conflicts=matching_labels(conflicts),
        created_by="max(IF(field = 'email', batch_claim, NULL))",
        **id_exprs,
    )
    return summarize_by(
        union_all(
            [
                parsed.selectExpr(
                    *_RECORD_COLUMNS, "copy", "size(flaws) > 0 AS flawed"
                ),
                joined,
            ]
        ),
        ["id_registro"],
        lambda rows: rows.groupBy(*_RECORD_COLUMNS).agg(*aggregations),
        estimated_rows,
        lambda fraction: parsed.select("id_registro").sample(fraction, seed=0),
    )


def _extract_identifiers(parsed: DataFrame) -> DataFrame:
    """Unpivot records to one row per identifier; ``own`` flags the record's own unique keys."""

    def identifier_exprs(field: str) -> tuple[str, ...]:
        own = f"tabela <=> {literal(_OWNER_TABLE_BY_FIELD.get(field))}"
        referencing = [
            table
            for table, record_type in feed.RECORD_TYPES.items()
            if field in record_type.labels
            or (field == "pedido_id" and record_type.has_order)
        ]
        return (
            *_label_key_exprs(
                field, f"IF({own} OR {is_in('tabela', referencing)}, {field}, NULL)"
            ),
            own,
        )

    return (
        parsed.filter(f"NOT array_contains(flaws, {literal(feed.UNREADABLE_ERROR)})")
        .selectExpr(
            *_RECORD_COLUMNS,
            "copy",
            unpivot(map(identifier_exprs, LABEL_COLUMNS), (*_LABEL_KEY, "own")),
        )
        .filter(all_set(_LABEL_KEY))
    )


def _stored_labels(stored: Shop, field: str) -> DataFrame:
    table, column = LABEL_COLUMNS[field]
    labels = stored[table].selectExpr(
        *_label_key_exprs(field, column), LEGACY[table].id
    )
    return labels.toDF(*_LABEL_KEY, "stored_id").filter(all_set(_LABEL_KEY))


def _label_key_exprs(field: str, value: str) -> tuple[str, str, str]:
    """Build the shuffle key expressions for a field's value, keeping order ids numeric."""
    return literal(field), *(("''", value) if field == "pedido_id" else (value, "0L"))
