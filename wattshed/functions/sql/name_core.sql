-- A norm without the words that most schools carry.
coalesce(array_to_string(list_filter(
    string_split($1, ' '),
    lambda word: NOT list_contains(string_split(
        'colegio escuela esc liceo l instituto centro educacional educacion educativa educativo parvulario '
        || 'jardin infantil basica media bicentenario politecnico tecnico profesional tp especial', ' '), word)
), ' '), '')
