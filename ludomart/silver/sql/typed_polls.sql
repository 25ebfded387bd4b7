-- Every row of the player-count log, typed, with the reason why it is invalid.
SELECT
    ingest_seq,
    appid,
    instant AS fetched_at,
    number,
    CASE WHEN number >= 0 THEN whole END AS player_count,
    CASE
        WHEN instant IS NULL THEN 'bad_time'
        WHEN number IS NULL THEN 'bad_number'
        WHEN number < 0 OR whole IS NULL THEN 'out_of_range'
    END AS fault
FROM (
    SELECT *,
    CASE WHEN regexp_full_match(
        fetched_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        fetched_at || if(regexp_matches(fetched_at, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
        AS TIMESTAMPTZ
    ))) END AS instant,
    CASE WHEN regexp_full_match(player_count, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(player_count AS DOUBLE) END AS number,
    TRY_CAST(trunc(TRY_CAST(player_count AS DECIMAL(38, 15))) AS BIGINT) AS whole
    FROM player_count_log
)
