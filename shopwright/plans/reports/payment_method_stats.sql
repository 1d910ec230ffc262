WITH methods AS (
    SELECT ['Cartão de Crédito', 'Cartão de Débito', 'Boleto', 'Pix'][forma_id] AS method,
           count(*) AS n, count_if(aprovado IS TRUE) AS approved,
               (100 * sum(valor))::HUGEINT AS cents,
           sum(parcelas) AS parts, count(parcelas) AS known
    FROM pagamento
    WHERE forma_id BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT method, n AS txn_count,
       ((20000 * approved + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS approval_pct,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS avg_ticket,
       (sign(parts) * ((20 * abs(parts) + known) // (2 * known)) * 0.1)::DECIMAL(11, 1)
           AS avg_installments
FROM methods
ORDER BY txn_count DESC, method
