-- Typed account dimension without contact columns.
SELECT NULLIF(NULLIF(id, 'NULL'), '') AS id, NULLIF(NULLIF(username, 'NULL'), '') AS username,
  NULLIF(NULLIF(firstName, 'NULL'), '') AS firstName, NULLIF(NULLIF(lastName, 'NULL'), '') AS lastName,
  TRY_CAST(NULLIF(NULLIF(userType, 'NULL'), '') AS INTEGER) AS userType,
  TRY_CAST(NULLIF(NULLIF(status, 'NULL'), '') AS INTEGER) AS status,
  try_strptime(createdTime, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS createdTime,
  NULLIF(concat_ws(' ', NULLIF(NULLIF(firstName, 'NULL'), ''), NULLIF(NULLIF(lastName, 'NULL'), '')), '') AS display_name
FROM accounts
