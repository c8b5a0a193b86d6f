WITH RECURSIVE f AS (
  SELECT chain_id, operand, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13))) AS f FROM chain_lines
),
valid AS (
  SELECT chain_id, operand, TRY_CAST(f[1] AS BIGINT) AS i, TRY_CAST(f[2] AS BIGINT) AS j, TRY_CAST(f[3] AS DOUBLE) AS v
  FROM f
  WHERE len(f) >= 3 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
    AND regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(f[3] AS DOUBLE))
),
place AS (
  SELECT chain_id, operand, row_number() OVER (PARTITION BY chain_id ORDER BY operand) AS n, count(*) OVER (PARTITION BY chain_id) AS of
  FROM (SELECT DISTINCT chain_id, operand FROM chain_lines)
),
cells AS (
  SELECT chain_id, n, of, i, j, max(v) AS v FROM valid JOIN place USING (chain_id, operand)
  GROUP BY ALL HAVING max(v) <> 0
),
-- From left to right; size adds up the magnitudes, to tell what cancels.
product(chain_id, n, of, i, j, v, size) AS (
  SELECT chain_id, n, of, i, j, v, abs(v) FROM cells WHERE n = 1
  UNION ALL
  SELECT p.chain_id, p.n + 1, p.of, p.i, c.j, sum(p.v * c.v), sum(p.size * abs(c.v))
  FROM product p JOIN cells c ON c.chain_id = p.chain_id AND c.n = p.n + 1 AND c.i = p.j
  GROUP BY p.chain_id, p.n, p.of, p.i, c.j
)
SELECT chain_id, i, j, v FROM product WHERE n = of AND abs(v) > 1e-12 * size
