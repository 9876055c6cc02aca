-- Listings of property type 'House' whose embedded address country is 'Colombia'.
SELECT _id, name, property_type, address.country AS country, address.market AS market, price
FROM listings
WHERE property_type = 'House' AND address.country = 'Colombia'
