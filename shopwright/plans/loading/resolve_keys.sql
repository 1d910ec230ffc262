WITH $feed_records, $resolved_labels
SELECT id_registro AS record_id, field, label, resolved_id,
       CASE WHEN label IS NULL THEN 'missing'
            WHEN resolved_id IS NOT NULL THEN 'resolved'
            ELSE 'unknown' END AS outcome
FROM resolved_labels
