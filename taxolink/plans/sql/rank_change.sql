WITH parsed AS (
  SELECT run_id, round, line,
         trim(string_split(split_part(line, ':', 1), chr(9))[1], ' ' || chr(9) || chr(13)) AS id,
         trim(string_split(split_part(line, ':', 1), chr(9))[-1], ' ' || chr(9) || chr(13)) AS score_text,
         list_filter(string_split(substr(line, strpos(line, ':') + 1), ' '), lambda x: x <> '') AS links
  FROM rank_state WHERE strpos(line, ':') > 0
),
scored AS (
  SELECT run_id, round, line, id, links,
         coalesce(CASE WHEN regexp_matches(score_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(score_text AS DOUBLE))
                       THEN TRY_CAST(score_text AS DOUBLE) END, 0.0) AS rank
  FROM parsed
),
best AS (
  SELECT run_id, round, id, max({'rank': rank, 'line': line}) AS b FROM scored GROUP BY run_id, round, id
),
kept AS (
  SELECT s.run_id, s.round, s.id, s.rank, s.links FROM scored s
  JOIN best ON best.run_id = s.run_id AND best.round = s.round AND best.id = s.id
   AND best.b.rank = s.rank AND best.b.line = s.line
  QUALIFY row_number() OVER (PARTITION BY s.run_id, s.round, s.id) = 1
),
rounds AS (SELECT DISTINCT run_id, round FROM rank_state),
pair AS (
  SELECT run_id, max(round) AS r2, min(round) AS r1 FROM (
    SELECT run_id, round, row_number() OVER (PARTITION BY run_id ORDER BY round DESC) AS k FROM rounds
  ) WHERE k <= 2 GROUP BY run_id HAVING count(*) = 2
),
b AS (SELECT k.run_id, k.id, k.rank FROM kept k JOIN pair p ON p.run_id = k.run_id AND k.round = p.r1),
a AS (SELECT k.run_id, k.id, k.rank FROM kept k JOIN pair p ON p.run_id = k.run_id AND k.round = p.r2)
SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.id, b.id) AS id, p.r1::INTEGER AS round_before,
       p.r2::INTEGER AS round_after, b.rank AS rank_before, a.rank AS rank_after, a.rank - b.rank AS delta
FROM a FULL JOIN b ON a.run_id = b.run_id AND a.id = b.id
JOIN pair p ON p.run_id = coalesce(a.run_id, b.run_id)
