-- The meter readings with the key of their commune.
SELECT barra_id, valid_time AS ts, comuna, $name_key(comuna) AS commune, demanda_mwh AS mwh
FROM commune_demand
