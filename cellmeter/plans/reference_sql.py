"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant is a complete query over the input tables registered as views
under their own names.  They are written independently of the Spark jobs,
row by row and with correlated subqueries where the jobs use windows and
buckets, and the tests compare the two.
"""

# Distinct file names as delivered, without the leading member folder.
_NAMES = "SELECT DISTINCT regexp_replace(filename, '^results/', '') AS name FROM artifacts"

NEW_ARTIFACTS_BY_FILE = f"""
SELECT name FROM ({_NAMES}) n
WHERE name NOT IN (SELECT filename FROM loaded_files WHERE filename IS NOT NULL)
"""

READ_PACKET_EXPORTS = r"""
SELECT regexp_replace(filename, '\.csv$', '') AS stem, line_no,
       string_split(line, chr(9)) AS fields, len(string_split(line, chr(9)))::INT AS n_fields
FROM packet_exports
"""

# One row per usable telemetry line, typed, before de-duplication.
_CANDIDATES = r"""
WITH l AS (
  SELECT log_file, line_no, uploaded_at, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS j FROM modem_log_lines
), o AS (
  SELECT *, TRY_CAST(regexp_extract(log_file, 'metadata_(\d+)_', 1) AS INTEGER) AS node_id
  FROM l WHERE json_valid(j) AND json_type(j) = 'OBJECT'
), k AS (
  SELECT *, json_keys(j) AS keys FROM o
), c AS (
  SELECT * FROM k
  WHERE len(keys) = len(list_distinct(list_transform(keys, lambda x: lower(x))))
    AND json_extract_string(j, '$.Timestamp') IS NOT NULL
    AND json_extract_string(j, '$.InterfaceName') IS NOT NULL
)
SELECT log_file, line_no, uploaded_at, node_id,
  TRY_CAST(json_extract_string(j, '$.Timestamp') AS DOUBLE) AS ts,
  json_extract_string(j, '$.InterfaceName') AS interface_name,
  json_extract_string(j, '$.InternalInterface') AS internal_interface,
  json_extract_string(j, '$.IPAddress') AS ip_address,
  json_extract_string(j, '$.InternalIPAddress') AS internal_ip_address,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.IMSIMCCMNC'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.IMSIMCCMNC') AS INTEGER) END AS imsi_mccmnc,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.NWMCCMNC'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.NWMCCMNC') AS INTEGER) END AS nw_mccmnc,
  substring(json_extract_string(j, '$.Operator'), 1, 20) AS operator,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.DeviceMode'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.DeviceMode') AS INTEGER) END AS device_mode,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.DeviceState'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.DeviceState') AS INTEGER) END AS device_state,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.RSSI'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.RSSI') AS INTEGER) END AS rssi,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.SequenceNumber'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.SequenceNumber') AS INTEGER) END AS sequence_number
FROM c
"""

# The de-duplicated sample table: first line in (log_file, line_no) order wins a key.
_SAMPLES = f"""
samples AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, interface_name, ts ORDER BY log_file, line_no) AS rn
    FROM ({_CANDIDATES}) x WHERE ts IS NOT NULL
  ) WHERE rn = 1
)
"""

MODEM_SAMPLES = f"""
WITH {_SAMPLES}
SELECT node_id, interface_name, ts, internal_interface, ip_address, internal_ip_address, imsi_mccmnc, nw_mccmnc,
       operator, device_mode, device_state, rssi, sequence_number
FROM samples
"""

TELEMETRY_REJECTS = r"""
WITH l AS (
  SELECT log_file, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS j FROM modem_log_lines
), v AS (
  SELECT *, json_valid(j) AS valid FROM l
), o AS (
  SELECT *, CASE WHEN valid THEN json_type(j) END AS jt FROM v
), k AS (
  SELECT *, CASE WHEN jt = 'OBJECT' THEN json_keys(j) END AS keys,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(j, '$.Timestamp') END AS t,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(j, '$.InterfaceName') END AS i
  FROM o
), r AS (
  SELECT log_file, line_no,
    CASE WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'json'
         WHEN len(keys) <> len(list_distinct(list_transform(keys, lambda x: lower(x)))) THEN 'case'
         WHEN t IS NULL OR i IS NULL THEN 'key' END AS reason
  FROM k
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

SEGMENT_MODEM_LOG = f"""
WITH {_SAMPLES}
SELECT node_id, interface_name, (floor(ts / 43200) * 43200)::BIGINT AS segment_start,
       count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts
FROM samples GROUP BY ALL
"""

SIGNAL_QUALITY_DAILY = f"""
WITH {_SAMPLES}
SELECT node_id, interface_name, operator, CAST(to_timestamp(floor(ts)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS samples, avg(rssi) AS mean_rssi, min(rssi) AS min_rssi,
       avg(CASE WHEN device_mode = 5 THEN 1.0 ELSE 0.0 END) AS lte_share
FROM samples GROUP BY ALL
"""

STALE_FEEDS = f"""
WITH {_SAMPLES}, t AS (SELECT DISTINCT node_id, ts FROM samples),
last AS (SELECT node_id, max(ts) AS last_ts FROM t GROUP BY node_id)
SELECT a.node_id, a.ts AS gap_start, (SELECT min(b.ts) FROM t b WHERE b.node_id = a.node_id AND b.ts > a.ts) AS gap_end
FROM t a
WHERE (SELECT min(b.ts) FROM t b WHERE b.node_id = a.node_id AND b.ts > a.ts) - a.ts > 600
UNION ALL
SELECT node_id, last_ts, NULL FROM last WHERE (SELECT max(ts) FROM samples) - last_ts > 600
"""

INTERFACE_TOPOLOGY = f"""
WITH {_SAMPLES}
SELECT node_id, internal_interface, interface_name, imsi_mccmnc, operator, ip_address, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, internal_interface ORDER BY ts DESC, interface_name) AS rn
  FROM samples
  WHERE internal_interface IN ('op0', 'op1', 'op2') AND imsi_mccmnc BETWEEN 99901 AND 99909
) WHERE rn = 1
"""

RANK_INTERFACES = f"""
WITH {_SAMPLES}, pref AS (
  SELECT unnest([99905, 99901, 99903, 99902, 99904, 99906, 99907, 99908, 99909]) AS m,
         unnest(range(1, 10)) AS p
), latest AS (
  SELECT node_id, imsi_mccmnc, internal_interface FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, imsi_mccmnc ORDER BY ts DESC, interface_name) AS rn
    FROM samples WHERE imsi_mccmnc IN (SELECT m FROM pref)
  ) WHERE rn = 1
)
SELECT node_id, (row_number() OVER (PARTITION BY node_id ORDER BY p))::INT AS rank, imsi_mccmnc, internal_interface
FROM latest JOIN pref ON imsi_mccmnc = m
"""

PREFERRED_MODEM_ADDRESS = f"""
WITH {_SAMPLES}
SELECT node_id, internal_ip_address, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY ts DESC, interface_name) AS rn
  FROM samples WHERE contains(interface_name, 'usb') AND contains(operator, 'Mobil')
) WHERE rn = 1
"""

# Runs of traceroutes: accepted headers, keys from the name.
_TRACEROUTES = r"""
traceroutes AS (
  SELECT * FROM (
    SELECT name, parts, content,
           list_filter(string_split(content, chr(10)), lambda x: NOT starts_with(x, '[WARN]'))[1] AS header
    FROM (
      SELECT name, string_split(replace(regexp_replace(name, '\.(txt|curl)$', ''), 'invenio_tracking_',
                                        'invenio.tracking.'), '_') AS parts,
             arg_min(content, (content = '', uploaded_at, source)) AS content
      FROM (SELECT regexp_replace(filename, '^results/', '') AS name, * FROM artifacts)
      WHERE regexp_matches(name, '\.(txt|curl)$') AND starts_with(name, 'traceroute_')
      GROUP BY name
    )
  ) WHERE len(parts) = 8
      AND regexp_full_match(parts[2], '[0-9]+') AND regexp_full_match(parts[3], '[0-9]+')
      AND regexp_full_match(parts[7], '[0-9]+') AND regexp_full_match(parts[8], '[0-9]+')
      AND starts_with(header, 'traceroute to ')
      AND NOT contains(header, 'Name or service not known') AND NOT contains(header, 'ERROR')
),
runs AS (
  SELECT name, parts[4] AS target, parts[5] AS interface, parts[6] AS dst_ip, parts[7]::BIGINT AS container_ts,
         parts[8]::INTEGER AS node_id, parts[2]::BIGINT AS start_ts, parts[3]::BIGINT AS end_ts
  FROM traceroutes
)
"""

# The bracket of every traceroute run: before, within and after samples and their states.
_BRACKET = f"""
WITH {_SAMPLES}, {_TRACEROUTES},
b AS (
  SELECT r.*,
    (SELECT max(ts) FROM samples s WHERE s.node_id = r.node_id AND s.interface_name = r.interface
       AND s.ts <= r.start_ts) AS before_ts,
    (SELECT min(ts) FROM samples s WHERE s.node_id = r.node_id AND s.interface_name = r.interface
       AND s.ts >= r.start_ts AND s.ts <= r.end_ts) AS within_ts,
    (SELECT min(ts) FROM samples s WHERE s.node_id = r.node_id AND s.interface_name = r.interface
       AND s.ts >= r.end_ts) AS after_ts
  FROM runs r
),
st AS (
  SELECT b.*,
    (sb.ip_address, sb.imsi_mccmnc, sb.operator, sb.device_mode, sb.device_state) AS s_before,
    (sw.ip_address, sw.imsi_mccmnc, sw.operator, sw.device_mode, sw.device_state) AS s_within,
    (sa.ip_address, sa.imsi_mccmnc, sa.operator, sa.device_mode, sa.device_state) AS s_after,
    sb.ip_address AS b_ip, sb.imsi_mccmnc AS b_mcc, sb.operator AS b_op, sb.device_mode AS b_mode,
    sb.device_state AS b_state
  FROM b
  LEFT JOIN samples sb ON sb.node_id = b.node_id AND sb.interface_name = b.interface AND sb.ts = b.before_ts
  LEFT JOIN samples sw ON sw.node_id = b.node_id AND sw.interface_name = b.interface AND sw.ts = b.within_ts
  LEFT JOIN samples sa ON sa.node_id = b.node_id AND sa.interface_name = b.interface AND sa.ts = b.after_ts
),
d AS (
  SELECT *, (before_ts IS NOT NULL AND after_ts IS NOT NULL
             AND s_before IS NOT DISTINCT FROM s_after
             AND (within_ts IS NULL OR s_within IS NOT DISTINCT FROM s_before)
             AND end_ts - before_ts <= 300 AND after_ts - start_ts <= 300) AS ok
  FROM st
)
"""

ENRICH_TRACEROUTES = _BRACKET + """
SELECT name, ok AS context_ok,
  CASE WHEN ok THEN trunc(end_ts - before_ts)::INT END AS gap_before_s,
  CASE WHEN ok THEN trunc(after_ts - start_ts)::INT END AS gap_after_s,
  CASE WHEN ok THEN before_ts END AS sample_before_ts,
  CASE WHEN ok THEN after_ts END AS sample_after_ts,
  CASE WHEN ok THEN b_ip END AS modem_ip,
  CASE WHEN ok THEN b_mcc END AS mccmnc,
  CASE WHEN ok THEN b_op END AS operator,
  CASE WHEN ok THEN CAST(b_mode AS VARCHAR) END AS network_technology,
  CASE WHEN ok THEN b_state END AS device_state
FROM d
"""



def _side(ts_col: str, out: str) -> str:
    return _BRACKET + f"""
SELECT name, {ts_col} AS {out}, x.ip_address, x.imsi_mccmnc, x.operator, x.device_mode, x.device_state
FROM d LEFT JOIN samples x ON x.node_id = d.node_id AND x.interface_name = d.interface AND x.ts = d.{ts_col}
"""


SAMPLE_BEFORE = _side("before_ts", "before_ts")
SAMPLE_AFTER = _side("after_ts", "after_ts")
FIRST_SAMPLE_WITHIN = _side("within_ts", "within_ts")

CONTEXT_CHECK = _BRACKET + """
SELECT name,
  CASE WHEN before_ts IS NULL OR after_ts IS NULL THEN 'missing'
       WHEN s_before IS DISTINCT FROM s_after OR (within_ts IS NOT NULL AND s_within IS DISTINCT FROM s_before)
         THEN 'changed'
       WHEN end_ts - before_ts > 300 OR after_ts - start_ts > 300 THEN 'far'
       ELSE 'ok' END AS reason,
  ok AS context_ok
FROM d
"""

# Every distinct measurement-file name split into its keys by kind.
_CATALOG = r"""
catalog AS (
  SELECT name, kind, parts,
    CASE kind WHEN 'dig' THEN 9 WHEN 'traceroute' THEN 8 ELSE 6 END AS want,
    CASE WHEN kind IN ('dig', 'traceroute') THEN parts[4] ELSE parts[2] END AS target,
    CASE WHEN kind IN ('dig', 'traceroute') THEN parts[5] ELSE parts[3] END AS interface,
    CASE kind WHEN 'dig' THEN parts[6] WHEN 'traceroute' THEN parts[7] ELSE parts[5] END AS c_ts,
    CASE kind WHEN 'dig' THEN parts[8] WHEN 'traceroute' THEN parts[8] ELSE parts[6] END AS n_id,
    CASE WHEN kind IN ('dig', 'traceroute') THEN parts[2] END AS s_ts,
    CASE WHEN kind IN ('dig', 'traceroute') THEN parts[3] END AS e_ts,
    CASE WHEN kind = 'traceroute' THEN parts[6] WHEN kind = 'dig' THEN NULL ELSE parts[4] END AS d_ip,
    CASE WHEN kind = 'dig' THEN parts[7] END AS resolver,
    CASE WHEN kind = 'dig' THEN parts[9] = '1' END AS subnet
  FROM (
    SELECT name,
      CASE WHEN split_part(name, '_', 1) IN ('dig', 'traceroute', 'fping', 'tcp', 'tls')
           THEN split_part(name, '_', 1) END AS kind,
      string_split(replace(regexp_replace(name, '\.(txt|curl)$', ''), 'invenio_tracking_', 'invenio.tracking.'),
                   '_') AS parts
    FROM (SELECT DISTINCT regexp_replace(filename, '^results/', '') AS name FROM artifacts)
    WHERE regexp_matches(name, '\.(txt|curl)$')
  )
),
keyed AS (
  SELECT *, coalesce(kind IS NOT NULL AND len(parts) = want
    AND regexp_full_match(c_ts, '[0-9]+') AND TRY_CAST(c_ts AS BIGINT) IS NOT NULL
    AND regexp_full_match(n_id, '[0-9]+') AND TRY_CAST(n_id AS INTEGER) IS NOT NULL
    AND (s_ts IS NULL OR (regexp_full_match(s_ts, '[0-9]+') AND TRY_CAST(s_ts AS BIGINT) IS NOT NULL))
    AND (e_ts IS NULL OR (regexp_full_match(e_ts, '[0-9]+') AND TRY_CAST(e_ts AS BIGINT) IS NOT NULL)), false) AS ok
  FROM catalog
)
"""

CATALOG_ARTIFACTS = "WITH " + _CATALOG + """
SELECT name, kind, ok,
  CASE WHEN ok THEN target END AS target, CASE WHEN ok THEN interface END AS interface,
  CASE WHEN ok THEN TRY_CAST(c_ts AS BIGINT) END AS container_ts,
  CASE WHEN ok THEN TRY_CAST(n_id AS INTEGER) END AS node_id,
  CASE WHEN ok THEN TRY_CAST(s_ts AS BIGINT) END AS start_ts, CASE WHEN ok THEN TRY_CAST(e_ts AS BIGINT) END AS end_ts,
  CASE WHEN ok THEN d_ip END AS dst_ip, CASE WHEN ok THEN resolver END AS resolver_name,
  CASE WHEN ok THEN subnet END AS subnet_requested
FROM keyed
"""

EXPERIMENTS = "WITH " + _CATALOG + """
SELECT target, interface, TRY_CAST(c_ts AS BIGINT) AS container_ts, TRY_CAST(n_id AS INTEGER) AS node_id,
       count(DISTINCT name)::INT AS files, list_sort(list_distinct(list(kind))) AS kinds
FROM keyed WHERE ok GROUP BY ALL
"""
