WITH places AS (
    SELECT zip_code_prefix, radians(latitude) AS lat, radians(longitude) AS lng FROM dim_geography
),
trips AS (
    SELECT fact_order_items.*,
        sin(origin.lat) * sin(destination.lat)
            + cos(origin.lat) * cos(destination.lat) * cos(origin.lng - destination.lng) AS cosine
    FROM fact_order_items
    LEFT JOIN (
        SELECT seller_id, min(seller_zip_code_prefix) AS depot FROM stage_sellers GROUP BY ALL
    ) USING (seller_id)
    LEFT JOIN places AS origin ON origin.zip_code_prefix = depot
    LEFT JOIN places AS destination ON destination.zip_code_prefix = customer_zip_code_prefix
)
SELECT (250 * floor(6371 * acos(if(abs(cosine) > 1, sign(cosine), cosine)) / 250))::INT AS band_km,
    count(*) AS items, avg(carrier_transit_days) AS mean_transit_days,
    avg(freight_value)::DOUBLE AS mean_freight, avg(is_late) AS late_rate
FROM trips
GROUP BY ALL
