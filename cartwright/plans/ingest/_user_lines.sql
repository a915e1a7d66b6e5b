-- CSV lines with their target, their fields and whether they are loaded.
user_lines AS (
    SELECT
        file_path,
        line_no,
        split_part(string_split(file_path, '/')[-1], '.', 1) AS table_name,
        string_split(raw_line, ',')[1] AS email,
        nullif(rtrim(string_split(raw_line, ',')[2], chr(13)), '\N') AS city,
        replace(raw_line, chr(13), '') <> '' AND email <> '\N' AND length(email) <= 320
            AND coalesce(length(city), 0) <= 160 AS is_loaded
    FROM user_csv_lines
)
