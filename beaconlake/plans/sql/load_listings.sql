-- Typed listing dimension: NULL text and empty strings are missing values.
SELECT NULLIF(NULLIF(id, 'NULL'), '') AS id, NULLIF(NULLIF(submitterId, 'NULL'), '') AS submitterId,
  TRY_CAST(NULLIF(NULLIF(listingType, 'NULL'), '') AS INTEGER) AS listingType,
  TRY_CAST(NULLIF(NULLIF(propertyType, 'NULL'), '') AS INTEGER) AS propertyType,
  TRY_CAST(NULLIF(NULLIF(price, 'NULL'), '') AS BIGINT) AS price,
  NULLIF(NULLIF(address, 'NULL'), '') AS address, NULLIF(NULLIF(localityId, 'NULL'), '') AS localityId,
  NULLIF(NULLIF(localityString, 'NULL'), '') AS localityString, NULLIF(NULLIF(slug, 'NULL'), '') AS slug,
  TRY_CAST(NULLIF(NULLIF(latitude, 'NULL'), '') AS DOUBLE) AS latitude,
  TRY_CAST(NULLIF(NULLIF(longitude, 'NULL'), '') AS DOUBLE) AS longitude,
  TRY_CAST(NULLIF(NULLIF(bedrooms, 'NULL'), '') AS INTEGER) AS bedrooms,
  TRY_CAST(NULLIF(NULLIF(bathrooms, 'NULL'), '') AS INTEGER) AS bathrooms,
  TRY_CAST(NULLIF(NULLIF(certification, 'NULL'), '') AS INTEGER) AS certification,
  TRY_CAST(NULLIF(NULLIF(landSize, 'NULL'), '') AS BIGINT) AS landSize,
  TRY_CAST(NULLIF(NULLIF(buildingSize, 'NULL'), '') AS BIGINT) AS buildingSize,
  TRY_CAST(NULLIF(NULLIF(featureType, 'NULL'), '') AS INTEGER) AS featureType,
  TRY_CAST(NULLIF(NULLIF(showOnLanding, 'NULL'), '') AS INTEGER) AS showOnLanding,
  TRY_CAST(NULLIF(NULLIF(marketType, 'NULL'), '') AS INTEGER) AS marketType,
  TRY_CAST(NULLIF(NULLIF(isRemoved, 'NULL'), '') AS INTEGER) AS isRemoved,
  TRY_CAST(NULLIF(NULLIF(status, 'NULL'), '') AS INTEGER) AS status,
  try_strptime(createdTime, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS createdTime,
  try_strptime(lastUpdate, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS lastUpdate
FROM listings
