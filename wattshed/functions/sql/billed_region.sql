-- A typed region name without its prefix.
replace(replace(replace($billed_place($1), 'REGIÓN DEL ', ''), 'REGIÓN DE ', ''), 'REGIÓN ', '')
