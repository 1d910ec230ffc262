"""The shop's static lookup values."""

# Order statuses by id: awaiting payment, paid, picking, shipped, delivered, cancelled.
ORDER_STATUSES = {
    1: "Aguardando Pagamento",
    2: "Pago",
    3: "Em Separação",
    4: "Enviado",
    5: "Entregue",
    6: "Cancelado",
}
AWAITING_PAYMENT = 1
PAID = (2, 3, 4, 5)
CANCELLED = 6
NOT_CANCELLED = (AWAITING_PAYMENT, *PAID)

# Payment methods by id: credit card, debit card, bank slip, instant transfer.
PAYMENT_METHODS = {1: "Cartão de Crédito", 2: "Cartão de Débito", 3: "Boleto", 4: "Pix"}

# Customer statuses by id (active, inactive, blocked), and the id for each legacy status code.
CUSTOMER_STATUSES = {1: "Ativo", 2: "Inativo", 3: "Bloqueado"}
CUSTOMER_STATUS_IDS = {"A": 1, "I": 2, "B": 3}
ACTIVE, INACTIVE, BLOCKED = CUSTOMER_STATUS_IDS
