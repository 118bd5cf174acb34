-- The region that lists each customer's primary state.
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
)
SELECT customer_id, primary_state, listed.region
FROM customer_master LEFT JOIN listed ON state_code = primary_state
