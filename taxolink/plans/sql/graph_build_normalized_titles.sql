WITH rec AS (
  SELECT rec_id, dump_id, rev_ts, raw,
         coalesce(regexp_extract_all(raw, '(?s)<title>(.*?)</title>', 1)[-1], '') AS raw_title
  FROM wiki_records
),
acc AS (
  SELECT rec_id, dump_id, rev_ts, raw, replace(replace(trim(raw_title), ' ', '_'), ':', '_') AS title
  FROM rec
  WHERE NOT regexp_matches(raw, '[^\x00-\x7F]')
    AND contains(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'taxonavigation')
    AND NOT contains(raw_title, 'Category:')
    AND NOT contains(raw_title, 'Template:')
    AND trim(raw_title) <> ''
),
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT p.id, 0.1::DOUBLE * p.n_records AS rank, coalesce(list_sort(a.links), []::VARCHAR[]) AS links
FROM pages p LEFT JOIN (SELECT src, list(dst) AS links FROM occ GROUP BY src) a ON a.src = p.id
