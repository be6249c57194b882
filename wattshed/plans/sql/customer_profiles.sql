-- One profile per large customer.
SELECT customer_key, min(spelling) AS name, $first_eight(spelling) AS spellings,
    $first_eight(billed_name) AS communes, $first_eight(region) AS regions,
    min(year) AS first_year, max(year) AS last_year, count(*) AS row_count, sum(mwh) AS total_mwh, avg(mwh) AS mean_mwh,
    list_has_any(
        string_split(customer_key, ' '),
        ['colegio', 'escuela', 'esc', 'liceo', 'educacional', 'educacion', 'educativa', 'educativo', 'parvulario']
    ) OR contains(customer_key, 'jardin infantil') AS educational,
    list_has_any(string_split(customer_key, ' '), ['universidad', 'duoc', 'inacap'])
        OR contains(customer_key, 'instituto profesional') AS higher_education
FROM (SELECT *, $name_norm(customer) AS customer_key, $strip(customer) AS spelling FROM clean_contract_sales)
WHERE customer_key != ''
GROUP BY customer_key
