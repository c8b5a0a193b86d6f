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
)
SELECT run_id, round, row_number() OVER (PARTITION BY run_id, round ORDER BY rank DESC, id, line) AS pos, id, rank
FROM scored WHERE id NOT IN ('articles', 'EDL933', 'section', 'Apocynaceae)')
