SELECT rec_id FROM wiki_records WHERE contains(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'taxonavigation')
