WITH logged AS (
    SELECT ref_no AS value FROM request_log WHERE agg_id = 'AGG_A'
), banked AS (
    SELECT transaction_id AS value FROM bank_statement
), capitals AS (
    SELECT side, value,
           translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS form
    FROM (
        SELECT 'log' AS side, value FROM (FROM logged EXCEPT FROM banked)
        UNION ALL
        SELECT 'bank', value FROM (FROM banked EXCEPT FROM logged)
    )
), forms AS (
    SELECT side, value, ltrim(if(ends_with(form, '.0'), left(form, -2), form), '0') AS normal_form
    FROM capitals
    WHERE normal_form NOT IN ('', 'NA', 'NAN')
)
SELECT b.value AS transaction_id, normal_form, min(l.value) AS ref_no, count(*) AS candidates,
       (SELECT count(*) FROM banked WHERE banked.value = b.value) AS bank_rows
FROM forms b JOIN forms l USING (normal_form)
WHERE b.side = 'bank' AND l.side = 'log'
GROUP BY b.value, normal_form
