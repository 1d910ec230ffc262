SELECT id_pagamento AS payment_id, pedido_id AS order_id, dt_pagamento AS paid_at,
       coalesce(dt_pagamento, dt_pedido, '2025-11-01') AS recorded_at,
       CASE WHEN dt_pagamento IS NOT NULL THEN 'payment'
            WHEN dt_pedido IS NOT NULL THEN 'order'
            ELSE 'migration' END AS time_source
FROM pagamento LEFT JOIN pedido ON id_pedido = pedido_id
