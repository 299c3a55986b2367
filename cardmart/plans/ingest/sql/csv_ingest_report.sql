SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_code') AS bad_code,
       count(*) FILTER (outcome = 'bad_date') AS bad_date,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM ({{parsed_export}})
GROUP BY file_name
