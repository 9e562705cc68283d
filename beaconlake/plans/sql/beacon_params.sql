-- Every parameter of every line as raw key and value, last occurrence per key.
WITH l AS (SELECT row_number() OVER () AS line, path, string_split(substr(path, 4), '&') AS items FROM pixel_log),
i AS (SELECT line, path, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos FROM l),
kv AS (
  SELECT line, path, pos, split_part(item, '=', 1) AS k, substr(item, strpos(item, '=') + 1) AS v
  FROM i WHERE strpos(item, '=') > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY line, k ORDER BY pos DESC) AS rn FROM kv)
SELECT path, k AS param_key, v AS param_value FROM r WHERE rn = 1
