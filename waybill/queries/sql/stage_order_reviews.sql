SELECT review_id, order_id, review_score,
    coalesce(review_comment_title, 'No Title') AS review_comment_title,
    coalesce(review_comment_message, 'No Message') AS review_comment_message,
    try_cast(regexp_extract(
        regexp_replace(COLUMNS('_date$|_timestamp$'), '^0000.*', ''),
        '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
    ) AS TIMESTAMP)
FROM (
    SELECT review_score,
        regexp_replace(COLUMNS(* EXCLUDE review_score),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM raw_order_reviews
)
