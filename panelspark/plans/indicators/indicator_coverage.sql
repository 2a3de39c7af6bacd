-- uses: indicator_forward_fill
SELECT indicator, year, count(*) FILTER (age_years = 0) AS observed, count(*) FILTER (age_years > 0) AS carried,
       (SELECT count(*) FROM countries) - count(age_years) AS missing,
       avg(nullif(age_years, 0)) AS mean_age, max(nullif(age_years, 0)) AS max_age
FROM (SELECT indicator, unnest(generate_series(2010, 2024))::INTEGER AS year FROM series_catalog)
LEFT JOIN indicator_forward_fill USING (indicator, year)
GROUP BY indicator, year
