-- Total listing price per market; a missing market is one group.
SELECT address.market AS market, CAST(count(*) AS BIGINT) AS n_listings,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS total_price
FROM listings GROUP BY address.market
