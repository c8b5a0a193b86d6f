WITH rec AS (
  SELECT rec_id, dump_id, rev_ts, raw,
         coalesce(regexp_extract_all(raw, '(?s)<title>(.*?)</title>', 1)[-1], '') AS raw_title
  FROM wiki_records
),
reason AS (
  SELECT dump_id,
         CASE WHEN regexp_matches(raw, '[^\x00-\x7F]') THEN 'non_ascii'
              WHEN NOT contains(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'taxonavigation') THEN 'no_keyword'
              WHEN contains(trim(raw_title), 'Category:') OR contains(trim(raw_title), 'Template:') THEN 'namespace'
              WHEN trim(raw_title) = '' THEN 'untitled'
              ELSE 'accepted' END AS r
  FROM rec
)
SELECT dump_id, count(*) AS n_records,
       count(*) FILTER (WHERE r = 'non_ascii') AS non_ascii,
       count(*) FILTER (WHERE r = 'no_keyword') AS no_keyword,
       count(*) FILTER (WHERE r = 'namespace') AS namespace,
       count(*) FILTER (WHERE r = 'untitled') AS untitled,
       count(*) FILTER (WHERE r = 'accepted') AS accepted
FROM reason GROUP BY dump_id
