WITH RECURSIVE requests AS (
    SELECT * FROM request_log WHERE agg_id = 'AGG_A'
), deposits AS (
    SELECT transaction_id AS ref_no, cdm_card_num AS card_no, transaction_amount AS amount,
           transaction_date AS moment,
           coalesce(transaction_id IN (SELECT ref_no FROM requests WHERE ref_no NOT IN ('', 'NA')),
                    false) AS exact
    FROM $counted_deposits
), open_items AS (
    SELECT true AS at_bank, NULL::VARCHAR AS log_id, ref_no, card_no, amount, moment
    FROM deposits
    WHERE NOT exact
    UNION ALL
    SELECT false, log_id, ref_no, card_no, amount, log_date_time
    FROM requests
    WHERE log_id IS NOT NULL AND log_date_time IS NOT NULL
    QUALIFY bool_or(ref_no IN (SELECT ref_no FROM deposits WHERE exact))
                OVER (PARTITION BY log_id) IS NOT TRUE
        AND row_number() OVER (
            PARTITION BY log_id
            ORDER BY log_date_time, ref_no NULLS FIRST, card_no NULLS FIRST, amount NULLS FIRST
        ) = 1
), ranked AS (
    SELECT *, ltrim(regexp_replace(translate(trim(ref_no, ' '), 'abcdefghijklmnopqrstuvwxyz',
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[.]0$', ''), '0') AS form,
           row_number() OVER (PARTITION BY form, at_bank
                              ORDER BY moment, log_id, card_no NULLS FIRST) AS place
    FROM open_items
), items AS (
    SELECT *, coalesce(form NOT IN ('', 'NA', 'NAN'), false)
              AND count(*) OVER (PARTITION BY form, place) = 2 AS repaired
    FROM ranked
), offers AS (
    SELECT card_no, amount, cash.moment AS banked, request.moment AS logged,
           row_number() OVER (
               PARTITION BY card_no, amount
               ORDER BY abs(epoch_us(banked) - epoch_us(logged)), least(banked, logged)
           ) AS turn
    FROM items AS cash JOIN items AS request USING (card_no, amount)
    WHERE cash.at_bank AND NOT (request.at_bank OR cash.repaired OR request.repaired)
      AND abs(epoch_us(cash.moment) - epoch_us(request.moment)) <= 3e8
), taken AS (
    -- Each offer in turn is taken if both of its moments are still free.
    SELECT DISTINCT card_no, amount, 0::BIGINT AS turn,
           []::TIMESTAMP[] AS bank_times, []::TIMESTAMP[] AS log_times, NULL::TIMESTAMP AS moment
    FROM offers
    UNION ALL
    SELECT card_no, amount, offers.turn,
           if(banked IN bank_times OR logged IN log_times, bank_times, bank_times || [banked]),
           if(banked IN bank_times OR logged IN log_times, log_times, log_times || [logged]),
           if(banked IN bank_times OR logged IN log_times, NULL, banked)
    FROM taken JOIN offers USING (card_no, amount)
    WHERE offers.turn = taken.turn + 1
), judged AS (
    SELECT moment, amount, 'reference' AS rule FROM deposits WHERE exact
    UNION ALL
    SELECT moment, amount,
           CASE WHEN repaired THEN 'repaired_reference' WHEN turn > 0 THEN 'card_amount_time'
                ELSE 'unmatched' END
    FROM items LEFT JOIN taken USING (card_no, amount, moment)
    WHERE at_bank
)
SELECT moment::DATE AS deposit_date, rule, count(*) AS deposits, coalesce(sum(amount), 0) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY deposit_date) AS share
FROM judged
GROUP BY deposit_date, rule
