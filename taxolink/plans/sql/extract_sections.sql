SELECT rec_id, (unnest(generate_series(0, len(s) - 1)))::INTEGER AS pos, unnest(s) AS section
FROM (SELECT rec_id, regexp_extract_all(raw, '(?:== Taxonavigation ==|==Taxonavigation==)[^()=]+', 0) AS s FROM wiki_records)
WHERE len(s) > 0
