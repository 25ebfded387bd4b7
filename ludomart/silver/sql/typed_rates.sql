-- Every row of the achievement log, typed, with the reason why it is invalid.
SELECT
    ingest_seq,
    appid,
    achievement_name,
    number AS percent,
    instant AS fetched_at,
    CASE
        WHEN instant IS NULL THEN 'bad_time'
        WHEN number IS NULL THEN 'bad_number'
        WHEN coalesce(achievement_name, '') = '' THEN 'missing_name'
    END AS fault
FROM (
    SELECT *,
    CASE WHEN regexp_full_match(
        fetched_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        fetched_at || if(regexp_matches(fetched_at, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
        AS TIMESTAMPTZ
    ))) END AS instant,
    CASE WHEN regexp_full_match(percent, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(percent AS DOUBLE) END AS number
    FROM achievement_log
)
