WITH RECURSIVE holdings AS (
    SELECT client_id, 'card' AS kind, card_no AS thing FROM request_log
    UNION
    SELECT retailer_id, 'wallet', ret_wallet_id FROM client_dim
), links AS (
    SELECT DISTINCT a.client_id AS here, b.client_id AS there
    FROM holdings a JOIN holdings b USING (kind, thing)
    WHERE b.client_id IS NOT NULL
), reached(client_id, other) AS (
    SELECT client_id, client_id FROM holdings WHERE client_id IS NOT NULL
    UNION
    SELECT client_id, there FROM reached JOIN links ON other = here
)
SELECT client_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY ALL
