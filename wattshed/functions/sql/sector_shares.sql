-- The five sector shares of a measure that has one column per sector and a total.
if(total_$1 > 0, $1_i / total_$1, 0) AS share_i,
if(total_$1 > 0, $1_r / total_$1, 0) AS share_r,
if(total_$1 > 0, $1_c / total_$1, 0) AS share_c,
if(total_$1 > 0, $1_p / total_$1, 0) AS share_p,
if(total_$1 > 0, $1_t / total_$1, 0) AS share_t
