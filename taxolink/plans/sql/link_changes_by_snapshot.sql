WITH
{shared/accepted_records}
{shared/record_links}
n AS (
  SELECT dump_id, src, dst, count(*) AS n FROM (SELECT dump_id, title AS src, unnest(links) AS dst FROM lk) GROUP BY ALL
),
pairs AS (
  SELECT * FROM (SELECT dump_id AS dump_before, lead(dump_id) OVER (ORDER BY dump_id) AS dump_after FROM (SELECT DISTINCT dump_id FROM wiki_records))
  WHERE dump_after IS NOT NULL
),
either AS (
  SELECT DISTINCT dump_before, dump_after, src, dst FROM pairs JOIN n ON n.dump_id IN (dump_before, dump_after)
)
SELECT e.*, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
FROM either e
LEFT JOIN n b ON b.dump_id = e.dump_before AND b.src = e.src AND b.dst = e.dst
LEFT JOIN n a ON a.dump_id = e.dump_after AND a.src = e.src AND a.dst = e.dst
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
