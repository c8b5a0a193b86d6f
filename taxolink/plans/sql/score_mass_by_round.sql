WITH RECURSIVE
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
),
deg AS (
  SELECT src, count(*) AS d FROM occ GROUP BY src
),
w AS (
  SELECT o.src, o.dst, count(*)::DOUBLE / any_value(deg.d) AS w
  FROM occ o JOIN deg USING (src) GROUP BY o.src, o.dst
),
pr(t, id, rank) AS (
  SELECT 0, id, 0.1::DOUBLE * n_records FROM pages
  UNION ALL
  SELECT p.t + 1, p.id, 7.5e-7 + 0.85 * coalesce(c.s, 0)
  FROM pr p
  LEFT JOIN (SELECT w.dst, sum(q.rank * w.w) AS s FROM pr q JOIN w ON q.id = w.src GROUP BY w.dst) c
    ON c.dst = p.id
  WHERE p.t < 50
),
leak AS (
  SELECT p.id,
         coalesce((SELECT count(*) FROM occ WHERE occ.src = p.id AND occ.dst NOT IN (SELECT id FROM pages))::DOUBLE
                  / nullif((SELECT count(*) FROM occ WHERE occ.src = p.id), 0), 0.0) AS miss_share,
         (SELECT count(*) FROM occ WHERE occ.src = p.id) = 0 AS dangling
  FROM pages p
),
per AS (
  SELECT pr.t, count(*) AS pages, sum(pr.rank) AS total,
         sum(pr.rank * leak.miss_share) AS miss, sum(CASE WHEN leak.dangling THEN pr.rank ELSE 0.0 END) AS dang
  FROM pr JOIN leak ON leak.id = pr.id GROUP BY pr.t
)
SELECT a.t::INTEGER AS round, a.pages, a.total, 0.85 * b.miss AS to_missing, b.dang AS on_dangling
FROM per a LEFT JOIN per b ON b.t = a.t - 1
