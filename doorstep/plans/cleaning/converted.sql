-- Raw order rows with the clean columns added, and the time rule that they break, if any.
WITH parsed AS (
    SELECT *,
           list_transform([receipt_time, sign_time], lambda text: if(
               regexp_full_match(text, '\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d'),
               try_strptime('2022-' || text, '%Y-%m-%d %H:%M:%S'), NULL)) AS moments
    FROM $source
), timed AS (
    SELECT * EXCLUDE (moments), moments[1] AS receipt_dt, moments[2] AS sign_dt,
           date_diff('second', moments[1], moments[2]) / 60 AS delivery_minutes
    FROM parsed
)
SELECT timed.* REPLACE (if(isfinite(poi_lng), poi_lng, NULL) AS poi_lng,
                        if(isfinite(poi_lat), poi_lat, NULL) AS poi_lat,
                        if(isfinite(receipt_lng), receipt_lng, NULL) AS receipt_lng,
                        if(isfinite(receipt_lat), receipt_lat, NULL) AS receipt_lat),
       coalesce(city_label, from_city_name) AS city,
       seq = min(seq) OVER (PARTITION BY order_id) AS is_first,
       CASE WHEN delivery_minutes IS NULL THEN 'bad_time'
            WHEN delivery_minutes < 1 THEN 'too_short'
            WHEN delivery_minutes > 480 THEN 'too_long' END AS fault
FROM timed LEFT JOIN city_labels USING (from_city_name)
