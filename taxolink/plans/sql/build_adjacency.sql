WITH
{shared/accepted_records}
{shared/record_links}
pages AS (
  SELECT title AS id, count(*) AS n_records FROM lk GROUP BY title
),
occ AS (
  SELECT title AS src, unnest(links) AS dst FROM lk
)
SELECT p.id, coalesce(list_sort(a.links), []::VARCHAR[]) AS links
FROM pages p LEFT JOIN (SELECT src, list(dst) AS links FROM occ GROUP BY src) a ON a.src = p.id
