-- Text without accents and other non-ASCII characters. DuckDB has no NFKD, so of the compatibility
-- characters only the no-break space and Latin-1's ordinals and superscripts are spelled out.
regexp_replace(strip_accents(translate($1, chr(160) || 'ªº¹²³', ' ao123')), '[^\x00-\x7F]', '', 'g')
