-- uses: real
SELECT * FROM (
  SELECT id, origin_kind, event_type,
         CASE WHEN origin_kind IS NULL THEN 'ORPHAN' WHEN event_type IS NULL THEN 'NO_TYPE'
              WHEN event_type <> origin_kind THEN 'MISMATCH' END AS issue,
         flow_value, realized_net
  FROM real
) WHERE issue IS NOT NULL
