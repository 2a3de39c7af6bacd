-- The region and the income group under which each country is counted.
SELECT country_code, CASE WHEN benchmark_group IN ('SAS', 'LCN') THEN benchmark_group ELSE 'SSF' END AS region,
       coalesce(income_group, 'unknown') AS income_group
FROM countries
