-- Search facets computed straight from raw log lines.
WITH tracker_events AS (
WITH l AS (SELECT row_number() OVER () AS line, ip, time, path, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip, '.'), lambda z: CAST(z AS INTEGER))) <= 255 THEN list_reduce(list_transform(string_split(ip, '.'), lambda z: CAST(z AS BIGINT)), lambda a, b: a * 256 + b) END AS v FROM pixel_log),
g AS (
  SELECT l.line, any_value(r.country) AS country, any_value(r.subdivision) AS subdivision, any_value(r.city) AS city,
         count(r.ip_start) > 0 AS matched
  FROM l LEFT JOIN ip_ranges r ON l.v BETWEEN r.ip_start AND r.ip_end GROUP BY 1)
SELECT CASE WHEN g.matched THEN concat_ws(', ', coalesce(g.country, ''), coalesce(g.subdivision, ''), coalesce(g.city, '')) ELSE '' END AS event_ip_to_locality,
  l.ip AS event_ip, try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AS event_time,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?se_ca=([^&]+)', 1), ''), '+', ' ')) AS event_category,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?tz=([^&]+)', 1), ''), '+', ' ')) AS event_tz,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?se_ac=([^&]+)', 1), ''), '+', ' ')) AS event_action,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?se_la=([^&]+)', 1), ''), '+', ' ')) AS event_label,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?sid=([^&]+)', 1), ''), '+', ' ')) AS event_sessionID,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?fp=([^&]+)', 1), ''), '+', ' ')) AS event_visitorID,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?p=([^&]+)', 1), ''), '+', ' ')) AS event_platform_type,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?aid=([^&]+)', 1), ''), '+', ' ')) AS event_aid,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?url=([^&]+)', 1), ''), '+', ' ')) AS event_url,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?refr=([^&]+)', 1), ''), '+', ' ')) AS event_refr
FROM l JOIN g USING (line)
),
s AS (
  SELECT event_url AS u, event_time, event_sessionID FROM tracker_events
  WHERE contains(event_url, 'cari') OR contains(event_url, 'search')),
x AS (
  SELECT s.*,
    lower(coalesce(nullif(regexp_extract(u, '/listingType_([\p{L}\p{N}_]+)', 1), ''),
                   nullif(regexp_extract(u, '(dijual|disewa|jualsewa|Dijual|Disewa|jual|sewa)', 1), ''))) AS lt_raw,
    replace(replace(lower(coalesce(
        nullif(regexp_extract(u, '/propertyType_([A-Za-z_\-\s%20,]+)', 1), ''),
        nullif(regexp_extract(u, '(vila|properti|rumah|apartemen|ruko|komersial|tanah|kost|ruang-kantor|gudang|hotel|pabrik|kios|kiosk|factory|gedung-bertingkat|kondotel|condotel|toko|store)', 1), ''))),
      '-', ' '), '%20', ' ') AS pt_key,
    'rent_type_' || nullif(regexp_extract(u, '/rentType_([\p{L}\p{N}_]+)', 1), '') AS rent_tok,
    'price_evaluation_' || nullif(regexp_extract(u, '/hasPriceEvaluation_([0-9,]+)', 1), '') AS eval_tok,
    'certification_type_' || nullif(regexp_extract(u, '/certificationType_([0-9,]+)', 1), '') AS cert_tok,
    regexp_extract_all(u, '/harga_([0-9,]+)', 1) AS r_price,
    regexp_extract_all(u, '/landSize_([0-9,]+)', 1) AS r_land,
    regexp_extract_all(u, '/buildingSize_([0-9,]+)', 1) AS r_build,
    regexp_extract_all(u, '/bedrooms_([0-9,]+)', 1) AS r_bed,
    regexp_extract_all(u, '/bathrooms_([0-9,]+)', 1) AS r_bath
  FROM s),
y AS (
  SELECT x.*, replace(lt_raw, 'di', '') AS lt_key,
    split_part(r_price[-1], ',', 1) AS price_lo, nullif(split_part(list_filter(r_price, lambda z: contains(z, ','))[-1], ',', 2), '') AS price_hi,
    split_part(r_land[-1], ',', 1) AS land_lo, nullif(split_part(list_filter(r_land, lambda z: contains(z, ','))[-1], ',', 2), '') AS land_hi,
    split_part(r_build[-1], ',', 1) AS build_lo, nullif(split_part(list_filter(r_build, lambda z: contains(z, ','))[-1], ',', 2), '') AS build_hi,
    split_part(r_bed[-1], ',', 1) AS bed_lo, nullif(split_part(list_filter(r_bed, lambda z: contains(z, ','))[-1], ',', 2), '') AS bed_hi,
    split_part(r_bath[-1], ',', 1) AS bath_lo, nullif(split_part(list_filter(r_bath, lambda z: contains(z, ','))[-1], ',', 2), '') AS bath_hi
  FROM x),
v AS (
  SELECT replace(replace(lower(token), '-', ' '), '%20', ' ') AS k, min(label) AS label FROM term_labels GROUP BY 1),
f AS (
  SELECT y.u AS event_url, y.event_time, y.event_sessionID,
    CASE WHEN lt_key IS NULL THEN NULL ELSE coalesce(t_lt.label, 'Any') END AS event_search_param_listing_type,
    CASE WHEN pt_key IS NULL THEN NULL ELSE coalesce(t_pt.label, 'Any') END AS event_search_param_property_type,
    CASE WHEN rent_tok IS NULL THEN NULL ELSE coalesce(t_r.label, 'Any') END AS event_search_param_rent_type,
    CASE WHEN eval_tok IS NULL THEN NULL ELSE coalesce(t_e.label, 'Any') END AS event_search_param_price_evaluation,
    CASE WHEN cert_tok IS NULL THEN NULL ELSE coalesce(t_c.label, 'Any') END AS event_search_param_certification_type,
    coalesce(price_lo, nullif(regexp_extract(u, '/MinHarga_([0-9]+)', 1), ''),
             replace(replace(replace(replace(replace(nullif(regexp_extract(u, 'min-([0-9,A-Za-z]+)', 1), ''),
               'juta', '000000'), 'jt', '000000'), 'mily', '000000000'), 'mil', '000000000'), '%20', ' ')) AS event_search_param_min_price,
    coalesce(price_hi, nullif(regexp_extract(u, '/MaksHarga_([0-9]+)', 1), ''),
             replace(replace(replace(replace(replace(nullif(regexp_extract(u, 'maks-([0-9,A-Za-z]+)', 1), ''),
               'juta', '000000'), 'jt', '000000'), 'mily', '000000000'), 'mil', '000000000'), '%20', ' ')) AS event_search_param_max_price,
    replace(nullif(regexp_extract(u, '/keywords_([A-Za-z_\-\s%20,]+)', 1), ''), '%20', ' ') AS event_search_param_keyword,
    coalesce(land_lo, nullif(regexp_extract(u, '/MinLuasTanah_([0-9,]+)', 1), '')) AS event_search_param_min_land_size,
    coalesce(land_hi, nullif(regexp_extract(u, '/MaksLuasTanah_([0-9,]+)', 1), '')) AS event_search_param_max_land_size,
    coalesce(build_lo, nullif(regexp_extract(u, '/MinLuasBangunan_([0-9,]+)', 1), '')) AS event_search_param_min_building_size,
    coalesce(build_hi, nullif(regexp_extract(u, '/MaksLuasBangunan_([0-9,]+)', 1), '')) AS event_search_param_max_building_size,
    coalesce(bed_lo, nullif(regexp_extract(u, 'MinKamarTidur_([0-9,]+)', 1), '')) AS event_search_param_min_bedrooms,
    coalesce(bed_hi, nullif(regexp_extract(u, 'MaksKamarTidur_([0-9,]+)', 1), '')) AS event_search_param_max_bedrooms,
    coalesce(bath_lo, nullif(regexp_extract(u, 'MinKamarMandi_([0-9,]+)', 1), '')) AS event_search_param_min_bathrooms,
    coalesce(bath_hi, nullif(regexp_extract(u, 'MaksKamarMandi_([0-9,]+)', 1), '')) AS event_search_param_max_bathrooms,
    coalesce(nullif(regexp_extract(u, 'sort_([0-9,]+)', 1), ''), nullif(regexp_extract(u, 'Urut_([0-9,]+)', 1), '')) AS event_search_param_sort_type,
    nullif(regexp_extract(u, 'page_([0-9,]+)', 1), '') AS event_search_param_pagination,
    nullif(regexp_extract(u, '/landSize_([0-9,]+)', 1), '') AS event_search_param_land_size
  FROM y
  LEFT JOIN term_labels t_lt ON t_lt.token = y.lt_key
  LEFT JOIN v t_pt ON t_pt.k = y.pt_key
  LEFT JOIN term_labels t_r ON t_r.token = y.rent_tok
  LEFT JOIN term_labels t_e ON t_e.token = y.eval_tok
  LEFT JOIN term_labels t_c ON t_c.token = y.cert_tok)
SELECT event_search_param_listing_type, event_search_param_property_type, event_search_param_rent_type, event_search_param_price_evaluation, event_search_param_certification_type, event_search_param_min_price, event_search_param_max_price, event_search_param_keyword, event_search_param_min_land_size, event_search_param_max_land_size, event_search_param_min_building_size, event_search_param_max_building_size, event_search_param_min_bedrooms, event_search_param_max_bedrooms, event_search_param_min_bathrooms, event_search_param_max_bathrooms, event_search_param_sort_type, event_search_param_pagination FROM f
