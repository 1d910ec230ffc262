WITH $table_cells
SELECT table_name, row_count, count(*)::INTEGER AS column_count,
       sum(row_count - filled)::BIGINT AS null_cells
FROM column_counts
GROUP BY ALL
UNION ALL VALUES ('status_pedido', 6, 2, 0), ('forma_pagamento', 4, 2, 0)
