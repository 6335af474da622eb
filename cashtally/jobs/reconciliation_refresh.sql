SELECT * FROM $transaction_reconciliation
