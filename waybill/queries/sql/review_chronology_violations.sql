SELECT *
FROM (
    SELECT review_id,
        try_cast(regexp_extract(
            regexp_replace(COLUMNS('_date$|_timestamp$'), '^0000.*', ''),
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
        ) AS TIMESTAMP)
    FROM (
        SELECT review_id,
            regexp_replace(COLUMNS('_date$|_timestamp$'),
                '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FROM raw_order_reviews
    )
)
WHERE review_answer_timestamp < review_creation_date
