WITH dl AS (
  SELECT DISTINCT line_id, set_id, file_name, load_id, loaded_at, line_no, line FROM point_lines
), loads AS (
  SELECT load_id, any_value(file_name) AS file_name, any_value(set_id) AS set_id, max(loaded_at) AS loaded_at
  FROM dl GROUP BY load_id
), days AS (
  SELECT DISTINCT set_id, CAST(loaded_at AS DATE) AS day FROM loads JOIN point_sets USING (set_id) WHERE stored_as = 'lines'
), cur AS (
  SELECT d.set_id, day, first(load_id ORDER BY loaded_at DESC, load_id DESC) AS load_id
  FROM days d JOIN loads l ON l.set_id = d.set_id AND CAST(l.loaded_at AS DATE) <= day GROUP BY d.set_id, day, file_name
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
), places AS (
  SELECT c.set_id, c.day, list_transform(v.vs, lambda e: e + 0) AS coords, radius_d AS d, max_ball_m AS m, count(*) AS own
  FROM cur c JOIN checked v ON v.load_id = c.load_id JOIN point_sets s ON s.set_id = c.set_id WHERE reason IS NULL GROUP BY ALL
), balls AS (
  SELECT a.set_id, a.day, a.coords, a.own, sum(b.own) <= a.m AS is_outlier
  FROM places a JOIN places b ON a.set_id = b.set_id AND a.day = b.day AND b.coords[1] BETWEEN a.coords[1] - a.d * 1.001 AND a.coords[1] + a.d * 1.001
   AND sqrt(list_reduce(list_transform(range(1, len(a.coords) + 1), lambda i: (a.coords[i] - b.coords[i]) * (a.coords[i] - b.coords[i])), lambda acc, e: acc + e)) <= a.d
  GROUP BY a.set_id, a.day, a.coords, a.own, a.m
), ordered AS (
  SELECT set_id, day, lag(day) OVER (PARTITION BY set_id ORDER BY day) AS day_before FROM days
), now AS (
  SELECT o.set_id, o.day, coalesce(sum(b.own), 0) AS num_points, coalesce(sum(b.own) FILTER (b.is_outlier), 0) AS num_outliers,
    count(*) FILTER (b.is_outlier) AS outlier_places, count(*) FILTER (b.is_outlier AND NOT coalesce(p.is_outlier, false)) AS new_places
  FROM ordered o LEFT JOIN balls b ON b.set_id = o.set_id AND b.day = o.day
  LEFT JOIN balls p ON p.set_id = o.set_id AND p.day = o.day_before AND p.coords = b.coords GROUP BY ALL
), gone AS (
  SELECT o.set_id, o.day, count(*) FILTER (NOT b.is_outlier) AS cleared_places, count(*) FILTER (b.is_outlier IS NULL) AS withdrawn_places
  FROM ordered o JOIN balls p ON p.set_id = o.set_id AND p.day = o.day_before AND p.is_outlier
  LEFT JOIN balls b ON b.set_id = o.set_id AND b.day = o.day AND b.coords = p.coords GROUP BY ALL
)
SELECT set_id, day, CAST(num_points AS BIGINT) AS num_points, CAST(num_outliers AS BIGINT) AS num_outliers, outlier_places, new_places,
  coalesce(cleared_places, 0) AS cleared_places, coalesce(withdrawn_places, 0) AS withdrawn_places
FROM now LEFT JOIN gone USING (set_id, day)
