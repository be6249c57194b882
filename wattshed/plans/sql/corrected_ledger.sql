-- The history that trends are fitted on, where no corrections are given.
SELECT commune, month, sector, mwh FROM patch_ledger_months
