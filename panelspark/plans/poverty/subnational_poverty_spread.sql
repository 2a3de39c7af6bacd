-- uses: dated_records
WITH places AS (
    SELECT country_code, year, district_code, max(poverty_headcount_pct) AS headcount
    FROM dated_records WHERE poverty_headcount_pct IS NOT NULL GROUP BY ALL
)
SELECT country_code, year, count(*) AS districts, max(nation.headcount) AS national_headcount,
       min(district.headcount) AS min_headcount, median(district.headcount) AS median_headcount,
       max(district.headcount) AS max_headcount,
       first(district.district_code ORDER BY district.headcount DESC, district.district_code) AS poorest_district
FROM (SELECT * FROM places WHERE district_code IS NOT NULL) district
LEFT JOIN (SELECT * FROM places WHERE district_code IS NULL) nation USING (country_code, year)
GROUP BY country_code, year
