SELECT * FROM (
    SELECT order_id, amount_due,
           coalesce(sum(valor) FILTER (aprovado), 0) AS approved_amount,
           status_id <> 1 AND count(id_pagamento) = 0 AS missing_payment,
           CASE WHEN bool_or(aprovado) THEN status_id = 6
                ELSE status_id BETWEEN 2 AND 5 AND count(id_pagamento) > 0 END AS wrong_approval,
           bool_or(aprovado AND (dt_pagamento IS NULL OR dt_pagamento < dt_pedido
                                 OR dt_pagamento > dt_pedido + INTERVAL 48 HOUR)) IS TRUE
                                     AS bad_date,
           bool_or(aprovado) IS TRUE AND approved_amount <> amount_due AS wrong_amount
    FROM ($order_totals) JOIN pedido ON id_pedido = order_id
        LEFT JOIN pagamento ON pedido_id = order_id
    WHERE status_id BETWEEN 1 AND 6
    GROUP BY order_id, amount_due, status_id
)
WHERE missing_payment OR wrong_approval OR bad_date OR wrong_amount
