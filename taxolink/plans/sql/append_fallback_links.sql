WITH secs AS (
  SELECT rec_id, raw, regexp_extract_all(raw, '(?:== Taxonavigation ==|==Taxonavigation==)[^()=]+', 0) AS nav, regexp_extract_all(raw, '(?:== Name ==|==Name==)[^()=]+', 0) AS names
  FROM wiki_records
)
SELECT rec_id,
       list_concat(
         flatten(list_transform(nav, lambda s: regexp_extract_all(s, '(?s)\[\[(.*?)\]\]', 1))),
         flatten(list_transform(range(len(names)), lambda i: CASE WHEN len(nav) > 0
           THEN regexp_extract_all(nav[-1], '(?s)\[\[(.*?)\]\]', 1) ELSE regexp_extract_all(raw, '(?s)\[\[(.*?)\]\]', 1) END))) AS links
FROM secs
