WITH t AS (
  SELECT run_id, round, line,
         strpos(line, ':') > 0 AS has_colon,
         string_split(line, chr(9)) AS tabs,
         split_part(line, ':', 1) AS prefix
  FROM rank_state
),
r AS (
  SELECT run_id, round, line,
    CASE
      WHEN trim(line, ' ' || chr(9) || chr(13)) = '' THEN 'blank'
      WHEN NOT has_colon AND NOT (len(tabs) >= 2 AND trim(tabs[1], ' ' || chr(9) || chr(13)) <> ''
           AND regexp_matches(trim(tabs[-1], ' ' || chr(9) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           AND coalesce(isfinite(TRY_CAST(trim(tabs[-1], ' ' || chr(9) || chr(13)) AS DOUBLE)), false)) THEN 'no_colon'
      WHEN has_colon AND strpos(prefix, chr(9)) = 0 THEN 'no_tab'
      WHEN has_colon AND NOT (regexp_matches(trim(string_split(prefix, chr(9))[-1], ' ' || chr(9) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           AND coalesce(isfinite(TRY_CAST(trim(string_split(prefix, chr(9))[-1], ' ' || chr(9) || chr(13)) AS DOUBLE)), false)) THEN 'bad_score'
    END AS reason
  FROM t
)
SELECT run_id, round, line, reason FROM r WHERE reason IS NOT NULL
