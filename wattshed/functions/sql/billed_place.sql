-- A typed place name, or null if it is unknown.
nullif(nullif(upper($strip($1)), 'S/I'), '')
