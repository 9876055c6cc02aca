-- Apartments offering TV or Wifi (exact), with their stored amenity list.
SELECT _id, amenities, property_type FROM listings
WHERE property_type = 'Apartment' AND len(list_filter(amenities, lambda x: x IN ('TV', 'Wifi'))) > 0
