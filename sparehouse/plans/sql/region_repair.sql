-- Each state's region before and after the listed ones are corrected.
WITH listed AS (
    SELECT region, unnest(string_split(states, ' ')) AS state_code
    FROM (VALUES
        ('Midwest', 'IA IL IN MI MN MO OH WI'),
        ('Northeast', 'CT MA ME NH NJ NY PA RI VT'),
        ('Plains', 'KS ND NE OK SD'),
        ('Southeast', 'AL DC DE FL GA KY MD MS NC SC TN VA WV'),
        ('Southwest', 'AZ CO NM NV TX UT'),
        ('West', 'AK AR CA HI ID LA MT OR WA WY')
    ) AS regions(region, states)
), repaired AS (
    SELECT state_code, stored.region AS old_region, coalesce(listed.region, stored.region) AS region
    FROM location_master AS stored LEFT JOIN listed USING (state_code)
)
SELECT *, old_region IS DISTINCT FROM region AS changed, count(*) OVER (PARTITION BY region) AS states
FROM repaired
ORDER BY region NULLS FIRST, state_code
