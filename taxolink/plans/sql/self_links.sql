WITH
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT src AS id, count(*) FILTER (WHERE src = dst) AS n_self, count(*) AS out_degree
FROM occ GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0
