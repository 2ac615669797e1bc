-- The haversine distance of all ordered pairs of sited contracts that lie in the same narrow band of latitude.
SELECT a, b, 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
))) AS metres
FROM (SELECT *, floor(latitude * 1000) + unnest([-1, 0, 1]) AS band FROM sited) AS a
JOIN sited AS b ON a.band = floor(b.latitude * 1000)
