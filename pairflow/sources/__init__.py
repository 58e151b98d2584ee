"""Sources: integer ranges, literal rows, declared-schema table reads."""
