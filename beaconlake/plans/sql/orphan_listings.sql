-- Listings whose submitter is not an account id.
SELECT id, submitterId FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = l.submitterId)
