WITH verdicts AS (
    SELECT trim(log_id, ' ') AS log_id, lower(trim(confirmed_cause, ' ')) AS cause, reviewed_at
    FROM break_reviews
), judged AS (
    SELECT log_id, first(cause ORDER BY reviewed_at DESC NULLS LAST, cause DESC) AS confirmed_cause,
           count(DISTINCT cause) AS causes, min(reviewed_at)::DATE AS judged_on
    FROM verdicts
    WHERE log_id <> '' AND cause <> ''
    GROUP BY log_id
), requests AS (
    SELECT log_id, min(log_date_time)::DATE AS logged_on,
           sum(amount) FILTER (processing_status = 'S') AS deposited
    FROM request_log
    WHERE agg_id = 'AGG_A' AND log_date_time IS NOT NULL
    GROUP BY log_id
), credits AS (
    SELECT log_id, sum(amount) AS credited FROM $all_credits GROUP BY ALL
), gaps AS (
    SELECT *, coalesce(deposited, 0) - coalesce(credited, 0) AS gap
    FROM judged LEFT JOIN requests USING (log_id) LEFT JOIN credits USING (log_id)
)
SELECT date_trunc('month', logged_on)::DATE AS report_month, confirmed_cause, count(*) AS breaks,
       count(*) FILTER (causes > 1) AS disputed,
       coalesce(sum(gap) FILTER (gap > 0), 0) AS owed_to_agents,
       coalesce(sum(-gap) FILTER (gap < 0), 0) AS owed_by_agents,
       avg(judged_on - logged_on) AS mean_days_to_verdict
FROM gaps
GROUP BY ALL
