WITH requested AS (
    SELECT id_pedido AS order_id,
           (SELECT count(*) FROM item_pedido WHERE pedido_id = id_pedido) AS lines,
           (SELECT count(*) FROM pagamento WHERE pedido_id = id_pedido) AS blocking_payments,
           (SELECT count(*) FROM pedido_cupom WHERE pedido_id = id_pedido) AS blocking_coupons
    FROM pedido
    WHERE status_id IN (1, 6)
)
SELECT order_id, blocking_payments + blocking_coupons = 0 AS deleted,
       if(deleted, lines, 0) AS lines_deleted, blocking_payments, blocking_coupons
FROM requested
