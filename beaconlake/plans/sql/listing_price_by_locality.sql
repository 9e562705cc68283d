-- Listing supply and asking prices per locality and listing type (nearest-rank median).
WITH l AS (
  SELECT NULLIF(NULLIF(localityId, 'NULL'), '') AS localityId,
         TRY_CAST(NULLIF(NULLIF(listingType, 'NULL'), '') AS INTEGER) AS listingType,
         TRY_CAST(NULLIF(NULLIF(price, 'NULL'), '') AS BIGINT) AS price
  FROM listings),
r AS (
  SELECT *, row_number() OVER (PARTITION BY localityId, listingType ORDER BY price) AS rn,
         count(price) OVER (PARTITION BY localityId, listingType) AS np
  FROM l WHERE price IS NOT NULL)
SELECT l.localityId, l.listingType, count(*) AS listings, count(l.price) AS priced, min(l.price) AS min_price,
       max(l.price) AS max_price,
       (SELECT min(r.price) FROM r WHERE r.localityId IS NOT DISTINCT FROM l.localityId
          AND r.listingType IS NOT DISTINCT FROM l.listingType AND r.rn * 2 >= r.np) AS median_price
FROM l GROUP BY 1, 2
