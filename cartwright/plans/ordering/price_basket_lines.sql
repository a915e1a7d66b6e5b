WITH {{priced_lines}}
SELECT * FROM priced_lines
