SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to, event_type
FROM (
    SELECT * FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts::DATE
                               ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST) = 1
)
