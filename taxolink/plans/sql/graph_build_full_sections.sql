WITH
{shared/accepted_records}
secs AS (
  SELECT rec_id, dump_id, title, raw,
         regexp_extract_all(raw, '(?:== Taxonavigation ==|==Taxonavigation==)(?:[^\n]|\n+[^=\n])*', 0) AS nav,
         regexp_extract_all(raw, '(?:== Name ==|==Name==)(?:[^\n]|\n+[^=\n])*', 0) AS names
  FROM acc
),
lk AS (
  SELECT rec_id, dump_id, title,
         list_filter(
           list_transform(
             list_concat(
               flatten(list_transform(nav, lambda s: regexp_extract_all(s, '(?s)\[\[(.*?)\]\]', 1))),
               flatten(list_transform(range(len(names)), lambda i: CASE WHEN len(nav) > 0 THEN regexp_extract_all(nav[-1], '(?s)\[\[(.*?)\]\]', 1) ELSE regexp_extract_all(raw, '(?s)\[\[(.*?)\]\]', 1) END))),
             lambda x: replace(replace(x, ' ', '_'), ':', '_')),
           lambda x: x <> '') AS links
  FROM secs
),
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT p.id, 0.1::DOUBLE * p.n_records AS rank, coalesce(list_sort(a.links), []::VARCHAR[]) AS links
FROM pages p LEFT JOIN (SELECT src, list(dst) AS links FROM occ GROUP BY src) a ON a.src = p.id
