SELECT table_name, sum(copies)::BIGINT AS built_rows, count(*) FILTER (sound) AS loaded_rows,
    count(*) FILTER (NOT sound) AS rejected_rows
FROM dimension_verdicts
GROUP BY ALL
