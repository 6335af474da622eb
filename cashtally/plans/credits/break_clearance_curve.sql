WITH gaps AS (
    SELECT DISTINCT log_id, day, sum(change) OVER (PARTITION BY log_id ORDER BY day) AS gap
    FROM $gap_movements
    WHERE greatest(day, logged_on) <= $last_date
), opened AS (
    SELECT log_id, min(day) AS opened_on,
           if(arg_min(gap, day) > 0, 'under_credited', 'over_credited') AS kind
    FROM gaps
    WHERE gap <> 0
    GROUP BY log_id
), breaks AS (
    SELECT kind, min(day) FILTER (day > opened_on AND gap = 0) AS cleared_on,
           (coalesce(cleared_on, $last_date) - opened_on)::INTEGER AS lasted
    FROM opened JOIN gaps USING (log_id)
    GROUP BY log_id, kind, opened_on
), ages AS (
    SELECT kind, age_days, count(*) AS at_risk,
           count(cleared_on) FILTER (lasted = age_days) AS cleared
    FROM (SELECT DISTINCT kind, lasted AS age_days FROM breaks) JOIN breaks USING (kind)
    WHERE lasted >= age_days
    GROUP BY ALL
)
SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY kind ORDER BY age_days) AS open_share
FROM ages
