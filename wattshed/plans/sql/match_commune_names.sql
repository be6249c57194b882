-- Every billed name against every metered name, by the textbook table of common subsequence lengths.
WITH RECURSIVE names AS (
    SELECT billed_name, array_to_string(list_sort(regexp_extract_all($name_key(billed_name), '[A-Z0-9]+')), ' ') AS a
    FROM (SELECT billed_name FROM clean_tariff_billing UNION SELECT billed_name FROM clean_contract_sales)
    WHERE billed_name IS NOT NULL
),
entries AS (
    SELECT commune, array_to_string(list_sort(regexp_extract_all(commune, '[A-Z0-9]+')), ' ') AS b
    FROM (SELECT DISTINCT commune FROM keyed_readings)
),
lengths AS (
    SELECT billed_name, commune, a, b, 0 AS i, [0 FOR j IN range(len(b) + 1)] AS common
    FROM names, entries
    WHERE a != '' AND b != ''
    UNION ALL
    SELECT billed_name, commune, a, b, i + 1, list_transform(extended, lambda value, j: list_max(extended[:j]))
    FROM (
        SELECT *, list_transform(common, lambda value, j: if(j > 1 AND a[i + 1] = b[j - 1], common[j - 1] + 1, value))
            AS extended
        FROM lengths
        WHERE i < len(a)
    )
),
matches AS (
    SELECT billed_name, commune, round_even(200 * common[-1] / (len(a) + len(b)), 0)::INT AS score
    FROM lengths
    WHERE i = len(a)
    QUALIFY row_number() OVER (PARTITION BY billed_name ORDER BY score DESC, commune) = 1 AND score >= 95
)
SELECT billed_name, commune, score
FROM names
LEFT JOIN matches USING (billed_name)
