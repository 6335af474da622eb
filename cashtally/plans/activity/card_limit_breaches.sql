SELECT agg_id, card_no, log_date_time::DATE AS report_date, count(*) AS request_count,
       coalesce(sum(r.amount), 0) AS amount, count(DISTINCT client_id) AS client_count,
       CASE WHEN count(*) <= 5 THEN 'amount' WHEN sum(r.amount) > 200000 THEN 'both'
            ELSE 'count' END AS breach
FROM request_log r
WHERE agg_id IS NOT NULL AND card_no IS NOT NULL AND log_date_time IS NOT NULL
GROUP BY agg_id, card_no, report_date
HAVING count(*) > 5 OR sum(r.amount) > 200000
