-- Every school against every customer, keeping the pairs worth comparing.
SELECT rbd, customer_key,
    len([word FOR word IN list_intersect(s.words, c.words) IF len(word) >= 4 AND word NOT IN ('santa', 'santo')])::INT
        AS shared_tokens,
    educational
FROM (SELECT rbd, string_split(core, ' ') AS words FROM school_name_aliases) AS s,
    (SELECT customer_key, educational, string_split($name_core(customer_key), ' ') AS words FROM customer_profiles) AS c
WHERE educational OR shared_tokens > 0
