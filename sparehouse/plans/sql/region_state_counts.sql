-- States per region.
SELECT region, count(*) AS states
FROM location_master
GROUP BY region
ORDER BY region NULLS FIRST
