WITH requests AS (
    SELECT log_id, min(client_id) AS client_id,
           count(*) FILTER (processing_status = 'S') AS successes,
           coalesce(sum(amount) FILTER (processing_status = 'S'), 0) AS success_amount
    FROM (SELECT DISTINCT * FROM request_log WHERE agg_id = 'AGG_A')
    GROUP BY log_id
), credits AS (
    SELECT log_id, count(*) AS credit_rows, count(DISTINCT route) AS routes,
           coalesce(sum(amount) FILTER (route = 'wallet'), 0) AS wallet_amount,
           coalesce(sum(amount) FILTER (route = 'limit'), 0) AS limit_amount
    FROM $all_credits
    GROUP BY log_id
)
SELECT log_id, client_id, success_amount, wallet_amount, limit_amount,
       wallet_amount + limit_amount - success_amount AS excess,
       CASE WHEN successes = 0 THEN 'not_successful' WHEN routes = 2 THEN 'both_routes'
            WHEN credit_rows > 1 THEN 'several_credits' ELSE 'wrong_amount' END AS cause
FROM requests JOIN credits USING (log_id)
WHERE excess > 0
