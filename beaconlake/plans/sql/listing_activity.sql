-- Listing views joined to listings and their submitting agents.
WITH l AS (
  SELECT NULLIF(NULLIF(id, 'NULL'), '') AS id, NULLIF(NULLIF(submitterId, 'NULL'), '') AS submitterId,
         TRY_CAST(NULLIF(NULLIF(listingType, 'NULL'), '') AS INTEGER) AS listing_type,
         TRY_CAST(NULLIF(NULLIF(price, 'NULL'), '') AS BIGINT) AS property_price,
         NULLIF(NULLIF(localityString, 'NULL'), '') AS property_locality,
         TRY_CAST(NULLIF(NULLIF(latitude, 'NULL'), '') AS DOUBLE) AS property_latitude,
         TRY_CAST(NULLIF(NULLIF(longitude, 'NULL'), '') AS DOUBLE) AS property_longitude,
         TRY_CAST(NULLIF(NULLIF(showOnLanding, 'NULL'), '') AS INTEGER) AS property_is_show_on_landing,
         TRY_CAST(NULLIF(NULLIF(featureType, 'NULL'), '') AS INTEGER) AS property_is_featured_type,
         NULLIF(NULLIF(localityId, 'NULL'), '') AS property_locality_id,
         TRY_CAST(NULLIF(NULLIF(marketType, 'NULL'), '') AS INTEGER) AS property_market_type
  FROM listings),
a AS (
  SELECT NULLIF(NULLIF(id, 'NULL'), '') AS id,
         NULLIF(concat_ws(' ', NULLIF(NULLIF(firstName, 'NULL'), ''), NULLIF(NULLIF(lastName, 'NULL'), '')), '') AS name,
         TRY_CAST(NULLIF(NULLIF(userType, 'NULL'), '') AS INTEGER) AS user_type
  FROM accounts)
SELECT l.id AS properties_id, l.listing_type, l.property_price, l.property_locality, l.property_latitude,
       l.property_longitude, l.property_is_show_on_landing, l.property_is_featured_type, l.property_locality_id,
       a.name AS property_agent_name, a.user_type AS property_agent_type, l.property_market_type,
       e.event_sessionID AS session_id
FROM tracker_events e
JOIN l ON e.event_label = l.id
JOIN a ON l.submitterId = a.id
WHERE e.event_category = 'Property'
