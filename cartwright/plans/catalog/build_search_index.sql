WITH {{postings}}
SELECT * FROM postings
