-- The indexed words of a text.
list_filter(
    regexp_extract_all({{fold $value}}, '[\p{L}\p{N}_]+'),
    lambda word: length(word) BETWEEN 3 AND 84 AND word NOT IN (
        'about', 'are', 'com', 'for', 'from', 'how', 'that', 'the', 'this', 'und', 'was', 'what',
        'when', 'where', 'who', 'will', 'with', 'www'
    )
)
