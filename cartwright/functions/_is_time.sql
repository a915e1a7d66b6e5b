-- Whether text is a time written HH:mm:ss.
regexp_full_match($value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
