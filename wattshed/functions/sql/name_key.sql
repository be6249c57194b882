-- The form in which place names are joined.
nullif(upper(regexp_replace($fold_accents($1), '^\s+|\s+$', '', 'g')), '')
