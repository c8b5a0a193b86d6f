WITH RECURSIVE
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT dump_id, title AS id, count(*) AS n_records FROM lk GROUP BY dump_id, title
),
occ AS (
  SELECT dump_id, title AS src, unnest(links) AS dst FROM lk
),
deg AS (SELECT dump_id, src, count(*) AS d FROM occ GROUP BY dump_id, src),
w AS (
  SELECT o.dump_id, o.src, o.dst, count(*)::DOUBLE / any_value(deg.d) AS w
  FROM occ o JOIN deg USING (dump_id, src) GROUP BY o.dump_id, o.src, o.dst
),
pr(t, dump_id, id, rank) AS (
  SELECT 0, dump_id, id, 0.1::DOUBLE * n_records FROM pages
  UNION ALL
  SELECT p.t + 1, p.dump_id, p.id, 7.5e-7 + 0.85 * coalesce(c.s, 0)
  FROM pr p
  LEFT JOIN (SELECT w.dump_id, w.dst, sum(q.rank * w.w) AS s FROM pr q JOIN w ON q.dump_id = w.dump_id AND q.id = w.src
             GROUP BY w.dump_id, w.dst) c
    ON c.dump_id = p.dump_id AND c.dst = p.id
  WHERE p.t < 50
),
shown AS (
  SELECT dump_id, id, rank, rank() OVER (PARTITION BY dump_id ORDER BY rank::FLOAT DESC) AS place
  FROM pr WHERE t = 50 AND id NOT IN ('articles', 'EDL933', 'section', 'Apocynaceae)')
),
pairs AS (
  SELECT * FROM (SELECT dump_id AS dump_before, lead(dump_id) OVER (ORDER BY dump_id) AS dump_after FROM (SELECT DISTINCT dump_id FROM wiki_records))
  WHERE dump_after IS NOT NULL
),
either AS (
  SELECT DISTINCT dump_before, dump_after, id FROM pairs JOIN shown s ON s.dump_id IN (dump_before, dump_after)
)
SELECT e.dump_before, e.dump_after, e.id, b.rank AS rank_before, a.rank AS rank_after, b.place AS place_before, a.place AS place_after,
       b.place - a.place AS place_change
FROM either e
LEFT JOIN shown b ON b.dump_id = e.dump_before AND b.id = e.id
LEFT JOIN shown a ON a.dump_id = e.dump_after AND a.id = e.id
