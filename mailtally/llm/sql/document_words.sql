-- Every word of every document, numbered from 1.
SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
