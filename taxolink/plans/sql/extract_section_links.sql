SELECT rec_id,
       flatten(list_transform(regexp_extract_all(raw, '(?:== Taxonavigation ==|==Taxonavigation==)[^()=]+', 0), lambda s: regexp_extract_all(s, '(?s)\[\[(.*?)\]\]', 1))) AS links
FROM wiki_records
