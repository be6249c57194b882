-- Text without white space of any kind at its ends.
regexp_replace($1, '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g')
