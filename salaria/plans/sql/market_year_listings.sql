-- Colombian listings in Puerto Alondra first reviewed in 2021, flattened.
SELECT _id, name, property_type, address.country AS country, address.market AS market,
       first_review, price
FROM listings
WHERE address.country = 'Colombia' AND address.market = 'Puerto Alondra'
  AND first_review >= TIMESTAMP '2021-01-01' AND first_review < TIMESTAMP '2022-01-01'
