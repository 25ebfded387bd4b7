-- Every store page, flattened and typed.
SELECT
    source_appid AS appid,
    name,
    is_free,
    type,
    coalesce(page.release_date.coming_soon, false) AS coming_soon,
    CASE WHEN regexp_full_match(spaced, '\d\d? [A-Za-z]{3}, \d{4}')
        THEN try_strptime(spaced, '%d %b, %Y')::DATE END AS release_date,
    price_overview.final / 100 AS price_final,
    price_overview.currency AS currency,
    CASE WHEN regexp_full_match(required_age, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(required_age AS DOUBLE) END AS required_age,
    regexp_replace(
        regexp_replace(short_description, '<[^>]+>', '', 'g'),
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS short_description,
    platforms.windows AS on_windows,
    platforms.mac AS on_mac,
    platforms.linux AS on_linux,
    genres,
    developers,
    publishers,
    categories,
    ingest_seq,
    snapshot_date,
    price_overview.discount_percent AS discount,
    CASE WHEN regexp_full_match(
        stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        stamp || if(regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
        AS TIMESTAMPTZ
    ))) END AS fetched_at
FROM (
    SELECT *,
        extracted_timestamp AS stamp,
        regexp_replace(release_date.date, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g') AS spaced
    FROM app_details
) page
