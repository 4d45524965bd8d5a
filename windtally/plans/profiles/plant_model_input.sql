-- uses: listing_profiles
SELECT
    scenario, 1003::BIGINT AS variant_id, plant_id, hour_no,
    round_even(unavailability * 10000, 0) / 10000 AS unavailability, '' AS rid
FROM listing_profiles
