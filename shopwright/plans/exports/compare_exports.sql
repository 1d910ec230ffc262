WITH $export_versions,
pairs AS (
    SELECT table_name, cells[1]::BIGINT AS row_id,
           first(cells) FILTER (NOT is_later) AS earlier, first(cells) FILTER (is_later) AS later
    FROM versions GROUP BY ALL
)
SELECT table_name, row_id,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted'
            ELSE 'changed' END AS change,
       if(change = 'changed',
          array_to_string([name FOR name, i IN names IF earlier[i] IS DISTINCT FROM later[i]], ','),
          NULL) AS changed_columns
FROM pairs JOIN headers USING (table_name)
WHERE earlier IS DISTINCT FROM later
