SELECT min(rec_id) AS first_rec_id, count(*) AS n_rows, list_sort(list(rec_id)) AS rec_ids,
       count(DISTINCT dump_id) AS n_dumps
FROM wiki_records GROUP BY raw HAVING count(*) > 1
