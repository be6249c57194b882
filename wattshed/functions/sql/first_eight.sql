-- The first eight sorted distinct values of a group, as one text.
coalesce(array_to_string(list_sort(list_distinct(list($1)))[:8], ' | '), '')
