SELECT
    appid,
    CASE WHEN regexp_full_match(
        stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
        AS TIMESTAMPTZ
    ))) END AS fetched_at,
    if(low <= high, low, NULL) AS owners_low,
    if(low <= high, high, NULL) AS owners_high,
    if(low <= high, (low + high) / 2, NULL) AS owners_mid,
    median_playtime
FROM (
    SELECT *,
        extracted_timestamp AS stamp,
        regexp_extract(regexp_replace(owners, '[ ,]', '', 'g'), '^\d{1,18}\.\.\d{1,18}$') AS span,
        TRY_CAST(split_part(span, '..', 1) AS BIGINT) AS low,
        TRY_CAST(split_part(span, '..', 2) AS BIGINT) AS high
    FROM newest_estimates
)
