-- uses: rounded_values
WITH of_groups AS (
    SELECT * FROM rounded_values WHERE country_code IN ('LCN', 'LIC', 'LMC', 'SAS', 'SSF', 'WLD')
), filled AS (
    SELECT covered.year, known.country_code,
           arg_min(known.value, (known.year > covered.year, abs(known.year - covered.year))) AS value
    FROM (SELECT DISTINCT 'poverty_ratio' AS indicator, year FROM of_groups) covered
    LEFT JOIN (SELECT * FROM of_groups WHERE value IS NOT NULL) known USING (indicator)
    GROUP BY ALL
)
PIVOT filled ON country_code IN (
    'LCN' AS lcn_poverty_avg, 'LIC' AS poverty_ratio_LIC, 'LMC' AS poverty_ratio_LMC,
    'SAS' AS sas_poverty_avg, 'SSF' AS ssf_poverty_avg, 'WLD' AS world_poverty_avg)
USING max(value) GROUP BY year
