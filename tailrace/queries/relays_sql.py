"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.relays`.

Columns that depend on random salts or JSON formatting cannot be reproduced and are omitted.
"""

from tailrace.queries.lender_sql import (
    IS_CHANGE,
    LATEST_OFFSETS_CTE,
    MESSAGE_ID,
    MESSAGE_CTES,
    TUPLE_CTES,
    extract_logical_table,
)

STREAM_ARCHIVE = rf"""
WITH {TUPLE_CTES}
SELECT {MESSAGE_ID}, array_to_string(segments[1:3], '.') AS db, segments[4] AS table_name, segments[5] AS version,
       segments[6] AS db_shard, segments[7] AS table_shard, protocol, if(min_ts IS NULL, 'wrong', 'right') AS verdict,
       min_ts, max_ts, msg_value
FROM messages LEFT JOIN dated USING ({MESSAGE_ID})
WHERE complete AND {IS_CHANGE} AND EXISTS (
    SELECT 1 FROM flow_rules WHERE stream_kind = 'archive'
       AND regexp_full_match(namespace, replace(regexp_escape(lower(source_namespace)), '\*', '.*')))"""

STREAM_ROUTER = f"""
WITH {MESSAGE_CTES}
SELECT flow_id, {MESSAGE_ID}, string_split(sink_namespace, '.')[3] AS out_topic,
       protocol || '.' || sink_namespace AS key_stem,
       CASE WHEN NOT plain AND (body ->> '$.schema.namespace') IS NOT NULL THEN sink_namespace END AS out_namespace,
       CASE WHEN NOT plain AND body IS NOT NULL THEN len(payload)::INTEGER END AS tuple_count
FROM messages JOIN flow_rules ON stream_kind = 'router' AND {extract_logical_table("source_namespace")} = logical_table"""

STREAM_RESUME_FROM_OFFSETS = f"""
WITH {MESSAGE_CTES}, {LATEST_OFFSETS_CTE}
SELECT m.topic, m.partition_no, msg_offset, m.protocol, namespace
FROM messages m JOIN latest_offsets l USING (topic)
LEFT JOIN next_offsets o ON o.stream_id = l.stream_id AND o.topic = m.topic AND o.partition_no = m.partition_no
WHERE l.stream_id = (SELECT min(stream_id) FROM flow_rules WHERE stream_kind = 'router')
  AND (next_offset IS NULL OR msg_offset >= next_offset)"""
