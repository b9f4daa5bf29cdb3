SELECT *,
       CASE WHEN len(missing_columns) > 0 THEN 'refused'
            WHEN NOT well_shaped THEN 'bad_shape'
            WHEN list_count(times) < list_count(texts[2:3]) THEN 'bad_time'
            WHEN list_count([hour]) + list_count(measures) < list_count(texts[4:9])
                THEN 'bad_number'
            ELSE 'accepted' END AS verdict
FROM export_values
