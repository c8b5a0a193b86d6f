WITH rec AS (
  SELECT rec_id, dump_id, rev_ts, raw,
         coalesce(regexp_extract_all(raw, '(?s)<title>(.*?)</title>', 1)[-1], '') AS raw_title
  FROM wiki_records
),
acc AS (
  SELECT rec_id, dump_id, rev_ts, raw, trim(raw_title) AS title
  FROM rec
  WHERE NOT regexp_matches(raw, '[^\x00-\x7F]')
    AND contains(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'taxonavigation')
    AND NOT contains(raw_title, 'Category:')
    AND NOT contains(raw_title, 'Template:')
    AND trim(raw_title) <> ''
)
SELECT title AS id, count(*) AS n_records, count(DISTINCT dump_id) AS n_dumps, count(DISTINCT raw) AS n_texts,
       min(rev_ts) AS first_rev, max(rev_ts) AS last_rev
FROM acc GROUP BY title HAVING count(*) >= 2
