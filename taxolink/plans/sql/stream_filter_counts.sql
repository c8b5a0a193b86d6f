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
SELECT r.dump_id, CAST(timezone('UTC', r.rev_ts) AS DATE) AS day, count(*) AS n_records,
       count(a.rec_id) AS accepted
FROM rec r LEFT JOIN acc a ON a.rec_id = r.rec_id
GROUP BY r.dump_id, CAST(timezone('UTC', r.rev_ts) AS DATE)
