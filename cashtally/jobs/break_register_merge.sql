WITH gaps AS (
    SELECT log_id,
           nullif(sum(change) FILTER (greatest(day, logged_on) <= $report_date), 0) AS previous_gap,
           coalesce(sum(change) FILTER (greatest(day, logged_on) <= $last_date), 0) AS current_gap
    FROM $gap_movements
    GROUP BY log_id
)
SELECT *, CASE WHEN previous_gap IS NULL THEN 'new' WHEN current_gap = 0 THEN 'cleared'
               WHEN previous_gap = current_gap THEN 'unchanged' ELSE 'changed' END AS break_state
FROM gaps
WHERE previous_gap IS NOT NULL OR current_gap <> 0
