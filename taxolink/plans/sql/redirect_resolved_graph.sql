WITH RECURSIVE
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
),
named AS (
  SELECT rec_id, dump_id,
         translate(trim(coalesce(regexp_extract_all(raw, '(?s)<title>(.*?)</title>', 1)[-1], '')), ' :', '__') AS id,
         translate(regexp_extract(raw, '<redirect title="([^"]*)"', 1), ' :', '__') AS target
  FROM redirect_records
),
redirects AS (
  SELECT id, arg_max(target, (dump_id, rec_id)) AS target FROM named WHERE id <> '' AND target <> '' GROUP BY id
),
walk(id, place) AS (
  SELECT id, target FROM redirects
  UNION
  SELECT w.id, r.target FROM walk w JOIN redirects r ON r.id = w.place
),
ends AS (
  SELECT id, place FROM walk WHERE place NOT IN (SELECT id FROM redirects)
),
moved AS (
  SELECT o.src, coalesce(e.place, o.dst) AS dst FROM occ o LEFT JOIN ends e ON e.id = o.dst
)
SELECT p.id, 0.1::DOUBLE * p.n_records AS rank, coalesce(list_sort(a.links), []::VARCHAR[]) AS links
FROM pages p LEFT JOIN (SELECT src, list(dst) AS links FROM moved GROUP BY src) a ON a.src = p.id
