WITH
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT p.id, coalesce(d.n, 0) AS out_degree
FROM pages p LEFT JOIN (SELECT src, count(*) AS n FROM occ GROUP BY src) d ON d.src = p.id
