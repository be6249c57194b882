-- The years in which the sources disagree most.
SELECT metric, extreme, year, gap, comparable
FROM audit_sources
    UNPIVOT (gap FOR metric IN (balance_vs_net_pct, balance_vs_gross_pct, metered_minus_gross_twh, metered_minus_balance_twh)),
    (VALUES ('largest'), ('smallest'), ('largest_absolute')) AS extremes(extreme)
QUALIFY row_number() OVER (
    PARTITION BY metric, extreme
    ORDER BY CASE extreme WHEN 'largest' THEN -gap WHEN 'smallest' THEN gap ELSE -abs(gap) END, year) = 1
