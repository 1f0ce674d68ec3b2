-- uses: envelopes
WITH messages AS (
    SELECT DISTINCT table_name, kafka_partition, kafka_offset, kafka_key, source_lsn
    FROM envelopes
    WHERE kafka_key IS NOT NULL AND source_lsn IS NOT NULL
)
SELECT
    table_name, kafka_partition, m.kafka_offset, kafka_key, m.source_lsn,
    max(earlier.source_lsn) AS newest_lsn,
    if(bool_or(earlier.source_lsn = m.source_lsn), 'resent', 'late') AS finding
FROM messages m JOIN messages earlier USING (table_name, kafka_partition, kafka_key)
WHERE earlier.kafka_offset < m.kafka_offset
GROUP BY table_name, kafka_partition, m.kafka_offset, kafka_key, m.source_lsn
HAVING m.source_lsn <= newest_lsn
