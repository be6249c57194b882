-- What intake has received, quarantined and stored per month, once all deliveries are in.
SELECT date_trunc('month', ts)::DATE AS month, sum(copies)::BIGINT AS received,
    sum(if(usable, 0, copies))::BIGINT AS quarantined, sum(if(usable, copies - 1, 0))::BIGINT AS repeats,
    count(*) FILTER (usable) AS stored, sum(if(usable, mwh, 0)) AS stored_mwh
FROM (SELECT *, commune IS NOT NULL AND mwh IS NOT NULL AS usable, count(*) AS copies FROM keyed_readings GROUP BY ALL)
GROUP BY ALL
