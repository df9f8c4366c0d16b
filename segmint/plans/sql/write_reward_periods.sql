-- uses: reward_ledger
-- The ledger as written by day ranges: equal to the ledger itself.
SELECT * FROM reward_ledger
