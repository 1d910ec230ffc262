"""Generate a small random shop dataset dominated by edge cases.

All names, addresses, tax ids and malformed records are synthetic. Values are drawn from short
lists, so ties, duplicates and boundary cases are common. Every foreign key is skewed, with one
hot key accounting for about a third of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from shopwright.schema.codes import ORDER_STATUSES, PAYMENT_METHODS
from tests.support import V2_TABLES

TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "\\N",
        "\\",
        "\\n",
        '"',
        '""',
        "a,b",
        ' say "hi" ',
        "tab\there",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
        "#not a comment",
        "nul\0",
        "\N{BYTE ORDER MARK}x",
    ),
    *(
        "ação",
        "ac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o",
        "📦",
        "\N{FULLWIDTH TILDE}",
    ),
]
# Month ends, a leap day, and both hours that daylight saving skips or repeats in New York.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *(
            "2023-01-31 23:59:59.999999",
            "2023-02-01 00:00",
            "2023-11-05 01:30",
            "2024-02-29 15:30",
        ),
        *(
            "2024-02-29 15:29:59.5",
            "2024-03-09 12:00",
            "2024-03-10 02:30",
            "2024-08-31 15:30",
        ),
    )
]
AMOUNTS = [
    "0.00",
    "0.01",
    "7.49",
    "7.50",
    "10.00",
    "10.00",
    "33.33",
    "33.33",
    "120.00",
    "-5.00",
]
MISSING_ID = 777_777

_CHILD_TABLES = [
    "endereco_cliente",
    "item_pedido",
    "pagamento",
    "pedido_cupom",
    "avaliacao_produto",
]
_VALID_VALUES = {
    "time": ["2024-03-10 02:30:00", "2024-08-31 15:30:00", "2025-10-01 00:00:00"],
    "money": ["10", "7.5", "0.00", "-3.25", "99999999.99", "0007.10"],
    "count": ["1", "2", "3", "05"],
    "flag": ["true", "false"],
}
_INVALID_VALUES = {
    "time": [
        "2025-02-30 00:00:00",
        "2025-10-01",
        "2025-10-01T00:00:00",
        "2025-10-01 24:00:00",
    ],
    "money": ["", "1,50", "1.234", "100000000", "1e3", " 5", "5\n", "+5", ".5"],
    "count": ["0", "-1", "6", "1.0", "40000", "2147483648", "x", "٣"],
    "flag": ["TRUE", "1", ""],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return _MessyShopGenerator(seed).tables()


class _MessyShopGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.customers = self._ids(50)
        self.addresses = self._ids(70)
        self.categories = self._ids(45)
        self.products = self._ids(60)
        self.coupons = self._ids(12)
        self.orders = self._ids(260)
        self.placed = {
            order_id: self._maybe(self._any(TIMESTAMPS), 0.1)
            for order_id in self.orders
        }
        email_templates = ("u{}@example.com", "U{}@example.com", " u{}@example.com ")
        self.emails = self.random.sample(
            [t.format(n) for n in range(40) for t in email_templates], 50
        )

    def tables(self) -> dict[str, list[dict]]:
        snapshot = {
            "tb_cliente": list(map(self._customer, self.customers, self.emails)),
            "endereco_cliente": list(map(self._address, self.addresses)),
            "categoria": self._category_tree(),
            "produto": list(map(self._product, self.products)),
            "estoque_produto": self._stock(),
            "pedido": list(map(self._order, self.orders)),
            "item_pedido": list(map(self._line, self._ids(900))),
            "pagamento": list(map(self._payment, self._ids(330))),
            "avaliacao_produto": list(map(self._review, self._ids(300))),
            "cupom_desconto": list(map(self._coupon, self.coupons)),
            "pedido_cupom": self._coupon_uses(),
            "carga_bruta": self._feed(),
        }
        return snapshot | {
            f"{name}_v2": self._exported_again(snapshot[name]) for name in V2_TABLES
        }

    def _exported_again(self, rows: list[dict]) -> list[dict]:
        """Return a later snapshot with deletes, inserts, and updates using other rows' values."""
        key_col, *value_cols = rows[-1]
        snapshot = rows[:1]
        for row in rows[1 : len(rows) * 9 // 10]:
            updated_cols = self.random.sample(value_cols, self._any([0, 0, 0, 0, 1, 2]))
            snapshot.append(
                row | {column: self._any(rows[1:])[column] for column in updated_cols}
            )
        return snapshot + [
            rows[0] | {key_col: new_id} for new_id in (MISSING_ID, 2**41)
        ]

    def _ids(self, count: int) -> list[int]:
        return self.random.sample(
            [*range(-count // 8, count), *range(2**40, 2**40 + count // 8)], count
        )

    def _any(self, values):
        return self.random.choice(values)

    def _maybe(self, value, null_probability: float = 0.15):
        return None if self.random.random() < null_probability else value

    def _one_of(self, ids: list[int]) -> int:
        return self.random.choices([ids[0], MISSING_ID, self._any(ids)], [33, 4, 63])[0]

    def _tax_id(self) -> str:
        return self._any(["{:03}.000-00", "{:03}00000", "-"]).format(
            self.random.randrange(60)
        )

    def _customer(self, customer_id: int, email: str) -> dict:
        is_hot_key = customer_id == self.customers[0]
        return {
            "id_cliente": customer_id,
            "nome": self._any(TEXTS[1:]),
            "email": email,
            "cpf": None if is_hot_key else self._maybe(self._tax_id(), 0.4),
            "dt_cadastro": self._maybe(self._any(TIMESTAMPS)),
            "status": (
                "A" if is_hot_key else self._any([*"AAAAAAAAIIIBB", "a", " ", None])
            ),
        }

    def _address(self, address_id: int) -> dict:
        is_hot_key = address_id == self.addresses[0]
        row = {
            "id_endereco": address_id,
            "cliente_id": (
                self.customers[0] if is_hot_key else self._one_of(self.customers)
            ),
            "cidade": self._any(["Lima", "lima", "Lima "]),
            "uf": "XA",
            "cep": self._any(["00001-000", "00001000", "00002-000"]),
            "principal": self._any([True, True, False, None]),
        }
        return row | {
            "complemento": "casa" if row["principal"] and address_id % 25 else None
        }

    def _category_tree(self) -> list[dict]:
        ids = self.categories
        chain = {ids[0]: None, **dict(zip(ids[1:20], ids))}
        invalid_parents = {
            ids[20]: ids[20],
            ids[21]: ids[22],
            ids[22]: ids[23],
            ids[23]: ids[21],
            ids[24]: MISSING_ID,
        }
        parents = {
            **chain,
            **invalid_parents,
            ids[25]: ids[24],
            ids[26]: ids[25],
            ids[27]: None,
        }
        names = ["Casa", "casa", "Casa ", "Moda", "a > b"]
        return [
            {
                "cat_id": category_id,
                "cat_nome": self._any(names),
                "cat_pai": parents.get(category_id, self._one_of(ids)),
            }
            for category_id in ids
        ]

    def _product(self, product_id: int) -> dict:
        is_hot_key = product_id == self.products[0]
        return {
            "id_produto": product_id,
            "sku": f"S{product_id}",
            "nome_produto": self._any(TEXTS[1:]),
            "descricao": "long text " * 9000 if is_hot_key else self._any(TEXTS),
            "categoria_id": (
                self.categories[5]
                if is_hot_key
                else self._maybe(self._one_of(self.categories))
            ),
            "fornecedor_id": self._maybe(self.random.randrange(25)),
            "preco_custo": "1.00" if is_hot_key else self._any(AMOUNTS),
            "preco_venda": "7.50" if is_hot_key else self._any(AMOUNTS),
            "ativo": self._any([True, False, None]),
            "dt_cadastro": self._maybe(self._any(TIMESTAMPS)),
        }

    def _stock(self) -> list[dict]:
        keys = {
            (self._one_of(self.products), self.random.randrange(60)) for _ in range(130)
        }
        quantities = [0, 0, 1, 9, 10, 19, 20, -3, 2**31 - 1, -(2**31)]
        return [
            {
                "produto_id": product_id,
                "deposito_id": warehouse_id,
                "qtd_disponivel": self._any(quantities),
                "qtd_reservada": self._any(quantities),
            }
            for product_id, warehouse_id in sorted(keys)
        ]

    def _order(self, order_id: int) -> dict:
        if order_id == self.orders[0]:
            return {
                "id_pedido": order_id,
                "cliente_id": self.customers[0],
                "endereco_entrega_id": self.addresses[0],
                "status_id": 5,
                "dt_pedido": self.placed[order_id],
            }
        return {
            "id_pedido": order_id,
            "cliente_id": self._one_of(self.customers[:38]),
            "endereco_entrega_id": self._maybe(self._one_of(self.addresses[:45]), 0.3),
            "status_id": self._any([0, 1, 1, 2, 2, 3, 4, 5, 5, 6, 6]),
            "dt_pedido": self.placed[order_id],
            "valor_frete": self._maybe(self._any(AMOUNTS), 0.5),
            "valor_desconto": self._maybe(self._any(AMOUNTS), 0.5),
            "obs": self._any(TEXTS),
        }

    def _line(self, line_id: int) -> dict:
        return {
            "id_item": line_id,
            "pedido_id": self._one_of(self.orders),
            "produto_id": self._one_of(self.products[:55]),
            "quantidade": self._any([1, 1, 1, 1, 1, 2, 2, 3, 0, -1]),
            "preco_unitario": self._any(AMOUNTS),
        }

    def _payment(self, payment_id: int) -> dict:
        order_id = self._one_of(self.orders)
        delay = timedelta(
            hours=self._any([0, 1, 48]), microseconds=self._any([0, 0, 1, -1])
        )
        return {
            "id_pagamento": payment_id,
            "pedido_id": order_id,
            "forma_id": self._any([1, 1, 2, 3, 4, 4, 9]),
            "valor": self._any(AMOUNTS),
            "dt_pagamento": self._maybe(
                (self.placed.get(order_id) or TIMESTAMPS[0]) + delay
            ),
            "aprovado": self._any([True, True, False, None]),
            "parcelas": self._any([1, 1, 2, 3, 12, 0, None]),
        }

    def _review(self, review_id: int) -> dict:
        return {
            "id_avaliacao": review_id,
            "produto_id": self._one_of(self.products),
            "cliente_id": self._one_of(self.customers[:40]),
            "nota": self._any([1, 2, 3, 4, 4, 5, 5, 5, 0, 6]),
            "comentario": self._any(TEXTS),
            "dt_avaliacao": self._maybe(self._any(TIMESTAMPS), 0.25),
        }

    def _coupon(self, coupon_id: int) -> dict:
        discounts = [
            ("0", None),
            ("100", None),
            (None, "0"),
            (None, "5"),
            ("100.01", None),
            (None, "-1"),
        ]
        percentage, amount = self._any([*discounts, ("5", "5"), (None, None)])
        return {
            "id_cupom": coupon_id,
            "codigo": f"C{coupon_id}",
            "percentual": percentage,
            "valor_fixo": amount,
            "dt_validade": self._maybe(self._any(TIMESTAMPS).date()),
            "ativo": self._any([True, False, None]),
        }

    def _coupon_uses(self) -> list[dict]:
        keys = {
            (self._one_of(self.orders), self._one_of(self.coupons)) for _ in range(160)
        }
        return [
            {"pedido_id": order_id, "cupom_id": coupon_id}
            for order_id, coupon_id in sorted(keys)
        ]

    def _value(self, field_type: str) -> str:
        return self._any(
            (_INVALID_VALUES if self.random.random() < 0.06 else _VALID_VALUES)[
                field_type
            ]
        )

    def _fields(self, table: str, email: str) -> dict:
        sku = f"S{self._one_of(self.products)}"
        note = self._any([text for text in TEXTS if "\0" not in (text or "")])
        status = self._any([*ORDER_STATUSES.values()])
        method = self._any([*PAYMENT_METHODS.values()])
        timestamp = self._value("time")
        amount = self._value("money")
        count = self._value("count")
        required, optional = {
            "tb_cliente": (
                {"nome": "📦" * self._any([1] * 9 + [150, 151]), "email": email},
                {"cpf": self._tax_id()},
            ),
            "endereco_cliente": (
                {
                    "email": email,
                    "logradouro": "",
                    "cidade": "Lima",
                    "uf": "XA",
                    "cep": "1",
                },
                {},
            ),
            "pedido": (
                {"email": email, "status": status},
                {"dt_pedido": timestamp, "valor_frete": amount, "obs": note},
            ),
            "item_pedido": (
                {"sku": sku, "quantidade": count},
                {"preco_unitario": amount},
            ),
            "pagamento": (
                {"forma": method, "valor": amount},
                {"aprovado": self._value("flag"), "parcelas": count},
            ),
            "pedido_cupom": (
                {"codigo": f"C{self._one_of(self.coupons)}"},
                {"canal": "web"},
            ),
            "avaliacao_produto": (
                {"email": email, "sku": sku, "nota": count},
                {"dt_avaliacao": timestamp, "comentario": note},
            ),
        }[table]
        return {
            **{
                name: self._maybe(value, 0.01)
                for name, value in required.items()
                if self.random.random() > 0.01
            },
            **{
                name: self._maybe(value)
                for name, value in optional.items()
                if self.random.random() > 0.4
            },
        }

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _batch(self, batch_id: int) -> Iterator[dict]:
        """Yield records for one customer and order, each usually either new or already stored."""
        is_new_customer = self._chance(0.4)
        is_new_order = self._chance(0.6)
        email = f"new{self.random.randrange(400)}@example.com"
        if is_new_customer == self._chance(0.1):
            email = self._any(self.emails[:8])
        order_id = self._any([MISSING_ID, *[5000 + self.random.randrange(400)] * 20])
        if is_new_order == self._chance(0.1):
            order_id = self._one_of(self.orders)

        parent_tables = ["tb_cliente"] * is_new_customer + ["pedido"] * is_new_order
        for table in parent_tables + self.random.choices(_CHILD_TABLES, k=3):
            payload = json.dumps(
                self._fields(table, email), ensure_ascii=self._any([True, False])
            )
            malformed = self._any(
                [None, "", payload[:-1], payload + "x", f"[{payload}]", "null"]
            )
            yield {
                "lote_id": batch_id,
                "emitido_em": self._any(TIMESTAMPS[-3:]),
                "tabela": table.upper() if self._chance(0.01) else table,
                "pedido_id": self._maybe(order_id, 0.02),
                "dados": malformed if self._chance(0.02) else payload,
            }

    def _feed(self) -> list[dict]:
        """Build a skewed feed: a third of records share a batch; a third of rows duplicate one row."""
        rows = [
            row
            for batch_id in range(170)
            for row in self._batch(batch_id if batch_id % 3 else 0)
        ]
        rows = [
            {"id_registro": record_id, **row}
            for record_id, row in zip(self._ids(len(rows)), rows)
        ]
        rows += self.random.choices(rows, k=60) + [rows[0]] * (len(rows) // 2)
        return self.random.sample(rows, len(rows))
