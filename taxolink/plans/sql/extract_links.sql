SELECT rec_id, (unnest(generate_series(0, len(l) - 1)))::INTEGER AS pos, unnest(l) AS link
FROM (SELECT rec_id, regexp_extract_all(raw, '(?s)\[\[(.*?)\]\]', 1) AS l FROM wiki_records)
WHERE len(l) > 0
