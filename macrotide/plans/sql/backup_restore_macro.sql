-- The rows of each series' last usable download of each UTC day.
-- uses: macro_lines
SELECT series_id, make_timestamp(epoch_us(ingested_at))::DATE AS snapshot_date,
    date, value, ingested_at
FROM macro_lines
QUALIFY rank() OVER (
    PARTITION BY series_id, snapshot_date ORDER BY ingested_at DESC, extract_id DESC
) = 1
