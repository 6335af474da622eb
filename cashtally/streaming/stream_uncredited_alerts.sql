SELECT DISTINCT log_id, log_date_time AS request_time, log_date_time + INTERVAL 30 MINUTE AS due_by
FROM request_log r
WHERE agg_id = 'AGG_A' AND processing_status = 'S'
  AND log_id IS NOT NULL AND log_date_time IS NOT NULL
  AND NOT EXISTS (
      FROM $all_credits c
      WHERE c.log_id = r.log_id
        AND credit_time BETWEEN r.log_date_time - INTERVAL 30 MINUTE
                            AND r.log_date_time + INTERVAL 30 MINUTE
  )
