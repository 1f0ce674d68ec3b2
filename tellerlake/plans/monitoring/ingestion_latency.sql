-- uses: bronze_rows
WITH
delays AS (
    SELECT
        table_name, min(loaded_at)::DATE AS load_date,
        (epoch_us(min(loaded_at)) - epoch_us(min(kafka_timestamp))) / 1e6 AS delay
    FROM bronze_rows
    GROUP BY table_name, kafka_partition, kafka_offset
),
days AS (
    SELECT
        table_name, load_date, count(*) AS messages, count(delay) AS n,
        count(*) FILTER (delay > 360) AS slow, list(delay ORDER BY delay NULLS LAST) AS rising
    FROM delays
    GROUP BY ALL
)
SELECT
    table_name, load_date, messages, messages - n AS untimed, slow,
    rising[ceil(0.5 * n)::BIGINT] AS p50_seconds,
    rising[ceil(0.95 * n)::BIGINT] AS p95_seconds,
    rising[n] AS max_seconds
FROM days
