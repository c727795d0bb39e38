calendar AS (
    SELECT hour, daypart, is_weekend,
           (CASE daypart WHEN 'peak' THEN 2.0 WHEN 'night' THEN 0.35 ELSE 1.0 END)::DOUBLE
               * (CASE WHEN is_weekend THEN 0.7 ELSE 1.0 END)::DOUBLE AS multiplier
    FROM (
        SELECT hour, unnest([false, true]) AS is_weekend,
               CASE WHEN hour BETWEEN 9 AND 17 THEN 'peak'
                    WHEN hour >= 22 OR hour <= 6 THEN 'night'
                    ELSE 'shoulder' END AS daypart
        FROM range(24) AS hours(hour)
    )
)
