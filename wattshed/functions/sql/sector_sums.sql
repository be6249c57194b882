-- A measure summed into one column per sector, and its total.
sum(if(sector = 'R', $1, 0)) AS $1_r,
sum(if(sector = 'C', $1, 0)) AS $1_c,
sum(if(sector = 'P', $1, 0)) AS $1_p,
sum(if(sector = 'I', $1, 0)) AS $1_i,
sum(if(sector = 'T', $1, 0)) AS $1_t,
sum($1) AS total_$1
