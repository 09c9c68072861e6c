WITH dl AS (
  SELECT DISTINCT line_id, set_id, file_name, load_id, loaded_at, line_no, line FROM point_lines
), loads AS (
  SELECT load_id, any_value(file_name) AS file_name, any_value(set_id) AS set_id, max(loaded_at) AS loaded_at
  FROM dl GROUP BY load_id
), cur AS (
  SELECT file_name, first(load_id ORDER BY loaded_at DESC, load_id DESC) AS current_load FROM loads GROUP BY file_name
), parsed AS (
  SELECT d.*, s.dim, regexp_replace(d.line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS txt
  FROM dl d LEFT JOIN point_sets s USING (set_id)
), fields AS (
  SELECT *, list_transform(string_split(txt, ','), lambda f: regexp_replace(f, '^[ \t]+|[ \t]+$', '', 'g')) AS fs
  FROM parsed
), vals AS (
  SELECT *, list_transform(fs, lambda f: TRY_CAST(f AS DOUBLE)) AS vs FROM fields
), checked AS (
  SELECT *, CASE
    WHEN dim IS NULL THEN 'unknown_set'
    WHEN txt = '' THEN 'blank'
    WHEN len(fs) <> dim THEN 'field_count'
    WHEN NOT list_bool_and(list_transform(fs, lambda f: regexp_matches(f, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'not_a_number'
    WHEN NOT list_bool_and(list_transform(vs, lambda v: coalesce(isfinite(v), false))) THEN 'non_finite'
  END AS reason FROM vals
), current AS (
  SELECT c.* FROM checked c JOIN cur ON cur.current_load = c.load_id
), ingest AS (
  SELECT line_id, set_id, file_name, line_no, vs AS coords, vs[1] AS x, vs[2] AS y FROM current WHERE reason IS NULL
)
SELECT l.load_id, l.file_name, l.set_id, l.loaded_at, l.load_id = cur.current_load AS is_current,
  CASE WHEN l.load_id <> cur.current_load THEN cur.current_load END AS superseded_by,
  count(*) AS num_lines, count(*) FILTER (WHERE c.reason IS NULL) AS valid_lines,
  count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected_lines
FROM loads l JOIN cur USING (file_name) JOIN checked c ON c.load_id = l.load_id
GROUP BY l.load_id, l.file_name, l.set_id, l.loaded_at, cur.current_load
