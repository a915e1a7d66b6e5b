-- Text without case and accents.
replace(strip_accents(lower($value)), 'ς', 'σ')
