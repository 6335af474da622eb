WITH RECURSIVE requests AS (
    SELECT log_id, nullif(nullif(ref_no, ''), 'NA') AS ref_no,
           CASE WHEN processing_status IN ('S', 'F') THEN amount END AS amount
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.log_id AS here, b.log_id AS there
    FROM requests a JOIN requests b USING (ref_no)
), reached(log_id, other) AS (
    SELECT log_id, log_id FROM requests
    UNION
    SELECT log_id, there FROM reached JOIN links ON other = here
), grouped AS (
    SELECT * FROM requests
    JOIN (SELECT log_id, min(other) AS group_id FROM reached GROUP BY ALL) USING (log_id)
), cash AS (
    SELECT group_id, sum(transaction_amount) AS banked
    FROM (SELECT DISTINCT group_id, ref_no FROM grouped)
    JOIN $counted_deposits ON transaction_id = ref_no
    GROUP BY ALL
)
SELECT group_id, count(DISTINCT log_id) AS id_count, count(DISTINCT ref_no) AS reference_count,
       coalesce(sum(amount), 0) AS request_amount, coalesce(min(banked), 0) AS bank_amount,
       request_amount - bank_amount AS difference
FROM grouped LEFT JOIN cash USING (group_id)
GROUP BY group_id
HAVING id_count > 1 OR reference_count > 1
