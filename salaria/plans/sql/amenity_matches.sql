-- Listings with an amenity exactly equal to 'TV', with how many times it appears.
SELECT _id, CAST(len(list_filter(amenities, lambda x: x = 'TV')) AS INTEGER) AS n_matches
FROM listings WHERE len(list_filter(amenities, lambda x: x = 'TV')) > 0
