from __future__ import annotations

import json

import pytest

from shopwright.schema.documents import (
    model_to_catalog,
    catalog_to_model,
    render_er_diagram,
)
from shopwright.schema.legacy import LEGACY
from shopwright.schema.normalized import NORMALIZED, STRICT
from shopwright.schema.spec import Column, ForeignKey, Model, Table


@pytest.mark.parametrize(
    ("part", "legacy", "normalized"),
    [
        ("columns", 81, 84),
        ("required", 49, 65),
        ("foreign_keys", 17, 18),
        ("unique", 5, 9),
        ("checks", 2, 14),
    ],
)
def test_model_column_and_constraint_counts(part, legacy, normalized):
    assert sum(len(getattr(table, part)) for table in LEGACY.values()) == legacy
    assert sum(len(getattr(table, part)) for table in NORMALIZED.values()) == normalized


def test_only_addresses_and_line_items_cascade_on_delete():
    cascading = {
        (t.name, key.parent)
        for t in NORMALIZED.values()
        for key in t.foreign_keys
        if key.cascade
    }
    assert cascading == {("endereco", "cliente"), ("item_pedido", "pedido")}


def test_check_constraints_use_renamed_columns():
    checks = [str(check) for check in NORMALIZED["item_pedido"].checks]
    assert checks == ["quantidade > 0", "preco_unitario_snapshot >= 0"]


def test_topological_order_and_upstream_tables():
    order = [table.name for table in NORMALIZED.parents_first()]
    assert all(
        order.index(p) < order.index(t.name)
        for t in NORMALIZED.values()
        for p in t.parents
    )
    upstream = set(STRICT.upstream_of("estoque_produto"))
    assert upstream == {
        "estoque_produto",
        "deposito",
        "produto",
        "categoria",
        "fornecedor",
    }


def test_rejects_constraints_on_unknown_columns_or_tables():
    with pytest.raises(ValueError, match="unknown columns"):
        Table("t", (Column("a"),), primary_key=("b",))
    with pytest.raises(ValueError, match="unknown tables"):
        Model([Table("t", (Column("a"),), foreign_keys=(ForeignKey("a", "missing"),))])


def test_catalog_and_er_diagram_include_every_relationship():
    diagram = render_er_diagram(LEGACY)
    assert model_to_catalog(LEGACY)["relationship_count"] == diagram.count("--") == 17
    assert "  categoria |o--o{ produto : categoria_id\n" in diagram
    assert "  pedido ||--o{ item_pedido : pedido_id\n" in diagram
    assert "    bigint cupom_id PK, FK\n" in diagram


@pytest.mark.parametrize("model", [LEGACY, NORMALIZED])
def test_catalog_round_trip_preserves_defaults_and_cascades(model):
    def get_column_defaults(tables: Model) -> dict:
        return {
            (t, c.name): c.default
            for t in tables
            for c in tables[t].columns
            if c.default
        }

    restored = catalog_to_model(json.loads(json.dumps(model_to_catalog(model))))
    assert (
        get_column_defaults(restored) == get_column_defaults(model)
        and len(get_column_defaults(model)) == 14
    )
    assert [t.foreign_keys for t in restored.values()] == [
        t.foreign_keys for t in model.values()
    ]
