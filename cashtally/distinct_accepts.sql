-- One row for each distinct decision that granted a deposit's limit replenishment.
SELECT identificationnumber AS log_id, txn_date_time::DATE AS day, status
FROM (SELECT DISTINCT * FROM limit_accept_log)
WHERE status = 'Accept' AND contains(identificationnumber, 'CDM')
