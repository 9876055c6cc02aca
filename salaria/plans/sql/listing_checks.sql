-- Every listing with its first failing check: repeated id, negative price, review after 2026-06-30.
WITH c AS (SELECT _id, count(*) AS copies FROM listings GROUP BY _id)
SELECT l._id,
       CASE WHEN c.copies > 1 OR l.price < 0 OR l.first_review >= TIMESTAMP '2026-07-01' THEN false ELSE true END
           AS is_valid,
       CASE WHEN c.copies > 1 THEN 'DUPLICATE_ID' WHEN l.price < 0 THEN 'BAD_PRICE'
            WHEN l.first_review >= TIMESTAMP '2026-07-01' THEN 'FUTURE_REVIEW' END AS reason
FROM listings l JOIN c ON c._id = l._id
