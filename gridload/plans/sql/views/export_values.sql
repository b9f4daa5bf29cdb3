SELECT *,
       [CASE WHEN regexp_full_match(
                      t, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d?:\d\d(:\d\d)?)?')
                  AND NOT contains(t, '0000')
             THEN try_strptime(replace(t, 'T', ' '), [
                 '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
                 '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) END
        FOR t IN texts[2:3]] AS times,
       CASE WHEN regexp_full_match(texts[4], ' *[+-]?\d+(\.0*)? *')
            THEN try_cast(texts[4] AS INT) END AS hour,
       [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(t AS DOUBLE))
             THEN try_cast(t AS DOUBLE) END
        FOR t IN texts[5:9]] AS measures
FROM export_texts
