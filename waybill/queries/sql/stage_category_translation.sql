SELECT regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
FROM raw_category_translation
