-- The words of a name without legal forms and connectors.
coalesce(array_to_string(list_filter(
    regexp_extract_all(replace(lower($fold_accents($1)), '&', ' y '), '[a-z0-9]+'),
    lambda word: NOT list_contains(string_split(
        's sa saa spa ltda limitada soc sociedad anonima cia compania company inc corp corporacion '
        || 'fundacion inmobiliaria comercial servicios de del la el los las y e en para por a', ' '), word)
), ' '), '')
