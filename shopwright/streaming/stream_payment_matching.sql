SELECT id_pedido AS order_id, count(id_pagamento) AS matched_payments,
       coalesce(sum(valor), 0) AS matched_amount, min(dt_pagamento) AS first_paid_at
FROM pedido
LEFT JOIN pagamento ON pedido_id = id_pedido AND aprovado
                   AND dt_pagamento BETWEEN dt_pedido AND dt_pedido + INTERVAL 48 HOUR
WHERE dt_pedido IS NOT NULL
GROUP BY id_pedido
